"""The arithmetic of context mixing, for many texts in lockstep.

A byte is predicted bit by bit from its contexts, the last few bytes. A gram is a context and the
byte that followed it, spelled out in one number, so no two contexts ever share a count. In sorted
order, the grams that agree up to any bit lie side by side, and their counts tell that bit's odds.

All log-odds here are those of the bit that really came. Its opposite would get exactly the
negated value at every step, so the two probabilities add up to 1.

Every ``take`` stays within bounds; ``mode="clip"`` only chooses numpy's faster loop.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallymap.llm.texts import CHUNK_BYTES, ODD_MULTIPLIER

ORDERS = (1, 3, 5)
BLOCK_BYTES = 64
SEGMENT_BYTES = 16_384
END_OF_TEXT = b"\xff"

LOG_ODDS_UNIT = 1 / 12
MATCH_LOG_ODDS = 2
PSEUDO_COUNT = 0.2
MIN_CONFIDENT_COUNT = 24
MIXER_RATE = 0.005
REFINER_RATE = 0.003
CALIBRATION_BINS = 12

N_GATES = 2 * len(ORDERS)
N_INPUTS = len(ORDERS) + 1

_LANES_PER_MIXER = 96


class Predictors(NamedTuple):
    """Sorted n-grams with their per-bit log-odds (eight packed int8) and a confidence flag.

    ``trusted`` marks contexts seen at least ``MIN_CONFIDENT_COUNT`` times. The first and last
    entries are sentinels, so every real n-gram has two neighbours.
    """

    grams: np.ndarray
    log_odds: np.ndarray
    trusted: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> Predictors:
        """Build predictors from each context's complete n-gram counts, ignoring duplicates."""
        grams, first_indices = np.unique(np.r_[0, grams, 1 << 62], return_index=True)
        counts = np.r_[0, counts, 0][first_indices]

        def sum_by_prefix(n_suffix_bits: int) -> np.ndarray:
            starts = np.flatnonzero(np.diff(grams >> n_suffix_bits, prepend=-1))
            return np.add.reduceat(counts, starts).repeat(
                np.diff(starts, append=len(grams))
            )

        log_odds = np.empty((len(grams), 8), np.int8)
        totals = sum_by_prefix(8)
        trusted = totals >= MIN_CONFIDENT_COUNT
        for bit in range(8):
            bit_counts = sum_by_prefix(7 - bit)
            odds = (bit_counts + PSEUDO_COUNT) / (totals - bit_counts + PSEUDO_COUNT)
            log_odds[:, bit], totals = (
                np.rint(np.log(odds) / LOG_ODDS_UNIT).clip(-127, 127),
                bit_counts,
            )
        return cls(grams, log_odds.view(np.uint64).ravel(), trusted)

    def including(
        self, grams: np.ndarray, log_odds: np.ndarray, trusted: np.ndarray
    ) -> Predictors:
        """Return a copy extended with n-grams from other contexts, deduplicating the input."""
        grams, first_indices = np.unique(grams, return_index=True)
        new_fields = (
            grams,
            log_odds.view(np.uint64)[first_indices],
            trusted[first_indices],
        )
        indices = self.grams.searchsorted(grams)
        return Predictors(
            *(
                np.insert(existing, indices, new)
                for existing, new in zip(self, new_fields)
            )
        )

    def nearest(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each n-gram's longest-prefix match, and the XOR of the two.

        The XOR is 256 for an unknown context.
        """
        indices = self.grams.searchsorted(grams)
        left_xor = self.grams.take(indices - 1) ^ grams
        right_xor = self.grams.take(indices) ^ grams
        return indices - (left_xor < right_xor), np.minimum(left_xor, right_xor).clip(
            0, 256
        )

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``log_odds`` and ``trusted`` for each n-gram. Unknown contexts get zero log-odds.

        An unseen n-gram uses its nearest match's log-odds before the first differing bit, the
        negated value at that bit, and zero after it.
        """
        indices, mismatches = self.nearest(grams)
        signs = (
            _build_bit_agreement_table().take(mismatches, axis=0, mode="clip").ravel()
        )
        log_odds = (self.log_odds.take(indices).view(np.int8) * signs).view(np.uint64)
        return log_odds, self.trusted.take(indices) & (mismatches < 256)


class Lanes(NamedTuple):
    """Text segments (one per lane), sorted longest first, padded to whole blocks and concatenated."""

    text_no: np.ndarray
    n_blocks: np.ndarray
    values: np.ndarray
    history: np.ndarray
    is_text: np.ndarray

    @classmethod
    def of(cls, segments: list[tuple[int, bytes]]) -> Lanes:
        """Build lanes from ``(text index, bytes)`` segments.

        ``history`` holds the eight bytes before each value, zero-padded at the start of a segment.
        """
        text_indices, payloads = zip(
            *sorted(segments, key=lambda segment: -len(segment[1]))
        )
        lengths = np.array([len(payload) for payload in payloads])
        n_blocks = -(-(lengths + 8) // BLOCK_BYTES)
        padding = n_blocks * BLOCK_BYTES - lengths
        data = bytes(8) + b"".join(
            payload + bytes(n) for payload, n in zip(payloads, padding.tolist())
        )
        values = np.frombuffer(data, np.uint8, offset=8)
        history = np.ndarray(len(values), "<u8", data, strides=1).copy()
        is_text = np.tile([True, False], len(payloads)).repeat(
            np.c_[lengths, padding].ravel()
        )
        return cls(np.array(text_indices), n_blocks, values, history, is_text)


def build_lanes(texts: Iterable[bytes]) -> Iterator[Lanes]:
    """Append an end-of-text marker to each text and yield lanes in batches of about ``CHUNK_BYTES``."""
    segments, batch_bytes = [], 0
    for text_index, text in enumerate(texts):
        terminated = text + END_OF_TEXT
        for start in range(0, len(terminated), SEGMENT_BYTES):
            segments.append((text_index, terminated[start : start + SEGMENT_BYTES]))
            batch_bytes += len(segments[-1][1]) + BLOCK_BYTES
            if batch_bytes >= CHUNK_BYTES:
                yield Lanes.of(segments)
                segments, batch_bytes = [], 0
    if segments:
        yield Lanes.of(segments)


def count_ngrams(lanes: Lanes) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of all orders in the lanes, and their counts."""
    grams, counts = np.unique(
        _highest_order_ngrams(lanes)[lanes.is_text], return_counts=True
    )
    by_order = [(grams, counts)]
    for grams, codes in _iter_lower_orders(grams):
        counts = np.bincount(codes, counts).astype(np.int64)
        by_order.append((grams, counts))
    return tuple(map(np.concatenate, zip(*reversed(by_order))))


class ContextIndex:
    """Index for finding n-grams whose context is missing from a set of predictors.

    The predictors must include the lower orders of every context they contain; those are always
    at least as frequent. Most lookups hit a hash table, and the rest fall back to binary search.
    """

    def __init__(self, predictors: Predictors):
        contexts = predictors.grams.take(find_run_starts(predictors.grams >> 8)) >> 8
        self.predictors = predictors
        self.n_bits = len(contexts).bit_length() + 1
        self.held = np.zeros(1 << self.n_bits, np.int64)
        self.held[_slots(contexts, self.n_bits)] = contexts

    def unknown_grams(self, lanes: Lanes) -> np.ndarray:
        """Return the distinct n-grams of all orders whose context is missing from the predictors."""
        highest_order = _highest_order_ngrams(lanes)
        contexts = highest_order >> 8
        is_miss = self.held.take(_slots(contexts, self.n_bits), mode="clip") != contexts
        by_order = [self._unknown(highest_order.compress(is_miss & lanes.is_text))]
        for higher, lower in pairwise(reversed(ORDERS)):
            by_order.append(
                self._unknown(_truncate_context(by_order[-1], higher - lower))
            )
        return np.concatenate(by_order)

    def _unknown(self, grams: np.ndarray) -> np.ndarray:
        grams = np.sort(grams)
        distinct = grams.take(find_run_starts(grams))
        return distinct[self.predictors.nearest(distinct)[1] == 256]


def find_run_starts(numbers: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(numbers), bool)
    is_first[1:] = numbers[1:] != numbers[:-1]
    return np.flatnonzero(is_first)


def code_lengths(lanes: Lanes, predictors: Predictors) -> np.ndarray:
    """Return each lane's code length in bits, updating its mixer and calibration after every block."""
    mixer_inputs = _MixerInputs(lanes, predictors)
    is_text = lanes.is_text.reshape(-1, 1, BLOCK_BYTES)
    block_offsets = np.cumsum(lanes.n_blocks) - lanes.n_blocks
    nats = np.zeros(len(lanes.n_blocks))
    # Process lanes in small batches so that each step's arrays fit in the CPU cache.
    for start in range(0, len(nats), _LANES_PER_MIXER):
        n_blocks = lanes.n_blocks[start : start + _LANES_PER_MIXER]
        mixer = _Mixer(len(n_blocks))
        for step in range(n_blocks[0]):
            active = slice(start, start + np.count_nonzero(n_blocks > step))
            blocks = block_offsets[active] + step
            losses = mixer.step(*mixer_inputs.of(blocks))
            nats[active] += (is_text[blocks].astype(np.float32) @ losses).sum(
                axis=(1, 2)
            )
    return nats / np.log(2)


def initial_weights() -> np.ndarray:
    """Return initial weights by input and gate, favouring each gate's highest trusted order."""
    order_offsets = np.arange(len(ORDERS))[:, None] - np.arange(N_GATES) // 2
    context_weights = np.select(
        [order_offsets > 0, order_offsets == 0, order_offsets == -1], [0.4, 0.6, 0.4]
    )
    return np.vstack([context_weights, np.full(N_GATES, 0.05)]).astype(np.float32)


class _Mixer:
    """Online logistic mixer with independent state for each lane.

    ``weights`` holds one set per gate and bit position. ``corrections`` calibrates the mixed
    log-odds with a learned offset per confidence bin, compensating for over- or underconfidence.
    """

    def __init__(self, n_lanes: int):
        self.weights = np.tile(initial_weights().T.repeat(8, axis=1), (n_lanes, 1, 1))
        self.corrections = np.zeros(n_lanes * CALIBRATION_BINS, np.float32)
        self.first_set = np.arange(n_lanes).repeat(BLOCK_BYTES) * N_GATES
        self.first_bin = (
            np.arange(n_lanes, dtype=np.int32).repeat(BLOCK_BYTES * 8)
            * CALIBRATION_BINS
        )
        self.one_hot = np.eye(N_GATES, dtype=np.float32) * np.float32(LOG_ODDS_UNIT)
        self.sum_by_bit = np.tile(np.eye(8, dtype=np.float32), (N_INPUTS, 1))

    def step(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Predict one block per active (leading) lane, update the model and return per-bit losses."""
        inputs = inputs.astype(np.float32)
        lane_shape = (len(gates) // BLOCK_BYTES, BLOCK_BYTES, -1)
        weights = self.weights[: lane_shape[0]]
        weight_sets = (weights * LOG_ODDS_UNIT).reshape(-1, N_INPUTS * 8)
        terms = weight_sets.take(
            self.first_set[: len(gates)] + gates, axis=0, mode="clip"
        )
        terms *= inputs
        logits = (terms @ self.sum_by_bit).clip(-20, 20)
        scaled_errors = MIXER_RATE / (1 + np.exp(logits))
        inputs *= scaled_errors.repeat(N_INPUTS, axis=0).reshape(inputs.shape)
        selector = self.one_hot.take(gates, axis=0, mode="clip").reshape(lane_shape)
        weights += selector.transpose(0, 2, 1) @ inputs.reshape(lane_shape)
        return self._refine(logits.ravel()).reshape(lane_shape)

    def _refine(self, logits: np.ndarray) -> np.ndarray:
        signs = np.sign(logits)
        bins = np.abs(logits).clip(0, CALIBRATION_BINS - 1).astype(np.int32)
        bins += self.first_bin[: len(bins)]
        bins = bins.astype(np.intp)
        inverse_probs = 1 + np.exp(
            signs * (-self.corrections).take(bins, mode="clip") - logits
        )
        errors = np.bincount(bins, signs - signs / inverse_probs)
        self.corrections[: len(errors)] += REFINER_RATE * errors
        return np.log(inverse_probs)


class _MixerInputs:
    """Context model and match model predictions for each byte in a batch of lanes.

    Each distinct n-gram is looked up once and inherits the log-odds of its lower orders.
    """

    def __init__(self, lanes: Lanes, predictors: Predictors):
        self.mismatches = _match_model_residuals(lanes).reshape(-1, BLOCK_BYTES)
        match_log_odds = _build_bit_agreement_table() * np.int8(
            round(MATCH_LOG_ODDS / LOG_ODDS_UNIT)
        )
        self.of_match = match_log_odds.view(np.uint64).ravel()

        highest_order, codes = _dictionary_encode(_highest_order_ngrams(lanes))
        (grams, codes), *higher_orders = reversed(
            [(highest_order, codes), *_iter_lower_orders(highest_order)]
        )
        log_odds = np.zeros((len(grams), N_INPUTS), np.uint64)
        log_odds[:, 0], n_trusted = predictors.look_up(grams)[0], np.zeros(
            len(grams), np.uint8
        )
        for i, (grams, next_codes) in enumerate(higher_orders):
            log_odds = log_odds.take(codes, axis=0, mode="clip")
            n_trusted = n_trusted.take(codes)
            log_odds[:, i + 1], trusted = predictors.look_up(grams)
            n_trusted += trusted & (n_trusted == i)
            codes = next_codes
        # Store each n-gram's gate offset in the match model's column so one lookup fetches both.
        log_odds[:, -1] = 2 * n_trusted
        self.log_odds = log_odds
        self.codes = codes.reshape(-1, BLOCK_BYTES)

    def of(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds (by input and bit) and the gate for each byte in the given blocks.

        The gate encodes the highest trusted context order and whether a match was found.
        """
        codes, mismatches = (
            array.take(blocks, 0).ravel() for array in (self.codes, self.mismatches)
        )
        inputs = self.log_odds.take(codes, axis=0, mode="clip")
        gates = inputs[:, -1].view(np.int64) + (mismatches < 256)
        inputs[:, -1] = self.of_match.take(mismatches, mode="clip")
        return inputs.view(np.int8), gates


def _highest_order_ngrams(lanes: Lanes) -> np.ndarray:
    """Encode the highest-order n-gram at each position.

    Layout, from the most significant bit: order marker, context (latest byte first), byte value.
    """
    order = max(ORDERS)
    grams = lanes.history >> 64 - 8 * order
    grams |= 1 << 8 * order
    grams <<= 8
    grams |= lanes.values
    return grams.view(np.int64)


def _truncate_context(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    return grams >> 8 * n_bytes & -256 | grams & 255


def _iter_lower_orders(grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each lower order's distinct n-grams, and codes mapping the order above onto them."""
    for higher, lower in pairwise(reversed(ORDERS)):
        grams, codes = _dictionary_encode(_truncate_context(grams, higher - lower))
        yield grams, codes


def _dictionary_encode(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and each input's index into them.

    A hash table removes most duplicates. N-grams evicted by a collision fall back to binary search.
    """
    n_bits = len(grams).bit_length() - 1
    slots = _slots(grams, n_bits)
    hash_table = np.zeros(1 << n_bits, np.int64)
    hash_table[slots] = grams
    collisions = np.flatnonzero(hash_table.take(slots, mode="clip") != grams)
    evicted, evicted_inverse = np.unique(grams[collisions], return_inverse=True)
    distinct = np.sort(np.r_[hash_table.compress(hash_table > 0), evicted])
    slot_codes = np.zeros(len(hash_table), np.int32)
    in_table = np.ones(len(distinct), bool)
    evicted_codes = distinct.searchsorted(evicted)
    in_table[evicted_codes] = False
    slot_codes[_slots(distinct.compress(in_table), n_bits)] = np.flatnonzero(in_table)
    codes = slot_codes.take(slots, mode="clip")
    codes[collisions] = evicted_codes.take(evicted_inverse)
    return distinct, codes


def _slots(grams: np.ndarray, n_bits: int) -> np.ndarray:
    slots = grams.view(np.uint64) * ODD_MULTIPLIER
    slots >>= 64 - n_bits
    return slots.view(np.int64)


def _match_model_residuals(lanes: Lanes) -> np.ndarray:
    """XOR each byte with the one that last followed the same context in its lane (256 if none)."""
    position_mask = (1 << (2 * CHUNK_BYTES - 1).bit_length()) - 1
    keys = lanes.history >> 32
    keys ^= lanes.history
    keys *= ODD_MULTIPLIER
    keys &= ~np.uint64(position_mask)
    keys |= np.arange(len(keys), dtype=np.uint64)
    lane_offsets = np.r_[0, np.cumsum(lanes.n_blocks) * BLOCK_BYTES]
    for start, stop in pairwise(lane_offsets.tolist()):
        keys[start:stop].sort()
    # Within each lane, equal contexts are now adjacent and ordered by position.
    same_context = keys[1:] ^ keys[:-1] <= position_mask
    same_context[lane_offsets[1:-1] - 1] = False
    matches = np.flatnonzero(same_context)
    previous, current = (
        keys.take(indices).view(np.int64) & position_mask
        for indices in (matches, matches + 1)
    )
    mismatches = np.full(len(keys), 256, np.uint16)
    mismatches[current] = lanes.values.take(previous) ^ lanes.values.take(current)
    return mismatches


def _build_bit_agreement_table() -> np.ndarray:
    """Build a lookup table of per-bit signs, indexed by the XOR of two bytes.

    Entries are 1 before the first differing bit, -1 at it and 0 after it. Row 256 is all zeros.
    """
    xor_prefixes = np.arange(257)[:, None] >> np.arange(7, -1, -1)
    return np.select([xor_prefixes == 0, xor_prefixes == 1], [1, -1]).astype(np.int8)
