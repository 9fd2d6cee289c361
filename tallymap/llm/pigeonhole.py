"""Probe selection for Hamming search, using the generalised pigeonhole principle.

Split 64 bits into ``m`` partitions and give each a threshold of at least -1, so that the thresholds
sum to ``d - m + 1``. Two fingerprints within distance ``d`` are then within the threshold of at
least one partition. Any such allocation is exact, so each query uses the one with the fewest
estimated candidates; -1 skips a partition on which the query is not selective.
See Qin et al., "GPH: Similarity search in Hamming space", 2018.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np

N_BITS = 64
HISTOGRAM_BITS = 11
# A probe is a shuffled row, which costs about as much as verifying this many candidates.
PROBE_COST = 16

BitPositions = Sequence[int]


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the cheapest partition count for uniform fingerprints. Larger inputs need fewer."""

    def estimate_cost(n_partitions: int) -> float:
        width = N_BITS // n_partitions
        budgets = np.array_split(range(max_distance + 1), n_partitions)
        n_probes = sum(
            math.comb(width, n_flips)
            for budget in budgets
            for n_flips in range(len(budget))
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_rows: int, n_partitions: int
) -> list[BitPositions]:
    """Greedily group the most correlated bits into partitions of nearly equal width.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits ``i`` and ``j`` set. Putting the
    correlated bits in the first partitions keeps the others selective.
    """
    bit_means = np.diag(cooccurrence) / n_rows
    std_devs = np.sqrt(bit_means * (1 - bit_means)) + 1e-9
    covariances = cooccurrence / n_rows - np.outer(bit_means, bit_means)
    abs_corr = np.abs(covariances) / np.outer(std_devs, std_devs)
    unassigned, partitions = list(range(N_BITS)), []
    for slots in np.array_split(range(N_BITS), n_partitions):
        selected: list[int] = []
        for _ in slots:
            selected.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, selected or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(selected)
    return partitions


def histogram_bits(partition: BitPositions) -> list[np.ndarray]:
    """Split a partition into groups of at most ``HISTOGRAM_BITS`` bits, one per histogram."""
    return np.array_split(partition, -(-len(partition) // HISTOGRAM_BITS))


def project_bits(fingerprints: np.ndarray, bits: Iterable[int]) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into a small integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def build_bitmask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with exactly these bits set."""
    return sum(-(1 << bit) if bit == N_BITS - 1 else 1 << bit for bit in map(int, bits))


def estimated_candidates(
    queries: np.ndarray,
    partition: BitPositions,
    histograms: Iterable[np.ndarray],
    max_distance: int,
) -> np.ndarray:
    """Estimate the candidate counts on a partition, indexed by threshold (from 0) and query.

    The histograms are exact; the bit groups they describe are assumed to be independent.
    """
    distances = range(max_distance + 1)
    probs = np.zeros((len(distances), len(queries)))
    probs[0] = 1
    for bits, histogram in zip(histogram_bits(partition), histograms):
        values, n_rows = np.arange(1 << len(bits)), histogram.sum()
        counts_by_distance = [
            histogram[values ^ _build_flip_masks(range(len(bits)), d)[:, None]].sum(0)
            for d in distances
        ]
        group_probs = (
            np.array(counts_by_distance)[:, project_bits(queries, bits)] / n_rows
        )
        probs = np.array(
            [(probs[: d + 1] * group_probs[d::-1]).sum(axis=0) for d in distances]
        )
    return n_rows * probs.cumsum(axis=0)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the cheapest thresholds that find every neighbour, indexed by partition and query.

    ``costs[p, t, q]`` is the cost of threshold ``t`` on partition ``p`` for query ``q``, for ``t``
    up to the search distance. Threshold ``t`` uses ``t + 1`` units of a budget of distance + 1.
    """
    n_partitions, budget, n_queries = costs.shape
    min_costs = np.full((budget + 1, n_queries), np.inf)
    min_costs[0] = 0
    choices = []
    for partition_costs in costs:
        costs_by_units = np.vstack([np.zeros(n_queries), partition_costs])
        options = [
            costs_by_units[: spent + 1] + min_costs[spent::-1]
            for spent in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    units = np.empty((n_partitions, n_queries), int)
    remaining = np.full(n_queries, budget)
    for i in reversed(range(n_partitions)):
        units[i] = choices[i][remaining, np.arange(n_queries)]
        remaining -= units[i]
    return units - 1


def generate_probes(
    queries: np.ndarray,
    partitions: Sequence[BitPositions],
    histograms: Sequence[Sequence[np.ndarray]],
    max_distance: int,
) -> Iterator[tuple[BitPositions, np.ndarray, np.ndarray]]:
    """Yield probe batches: a partition, queries, and the flip mask to apply to each for lookup."""
    distances = range(max_distance + 1)
    costs = [
        estimated_candidates(queries, partition, partition_histograms, max_distance)
        + PROBE_COST
        * np.cumsum([[math.comb(len(partition), d)] for d in distances], axis=0)
        for partition, partition_histograms in zip(partitions, histograms)
    ]
    for partition, thresholds in zip(partitions, allocate_thresholds(np.array(costs))):
        for distance in range(thresholds.max(initial=-1) + 1):
            active_queries = queries[thresholds >= distance]
            masks = _build_flip_masks(partition, distance)
            yield partition, active_queries.repeat(len(masks)), np.tile(
                masks, len(active_queries)
            )


def _build_flip_masks(bits: Iterable[int], n_flips: int) -> np.ndarray:
    return np.array(
        [build_bitmask(subset) for subset in combinations(bits, n_flips)], np.int64
    )
