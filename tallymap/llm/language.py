"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. All filters share their hash functions
and are stored slot by slot, one bit per language, so one lookup returns a bitmask of all
languages that contain an n-gram. The predicted language is the one that matches the largest
fraction of a text's n-grams, after correcting for its filter's false positive rate.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, isnotnull

from tallymap.llm.texts import (
    CHUNK_BYTES,
    ODD_MULTIPLIER,
    split_batches,
    to_code_points,
    map_characters,
    partial_sums,
    per_text,
    sanitised_text,
    with_struct_fields,
)
from tallymap.session import create_small_dataframe
from tallymap.storage import materialize

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 4
MIN_NGRAM_FREQUENCY = 1e-5
SLOT_BITS = 20
N_HASHES = 3
MAX_LANGUAGES = 2_000

_SPACE_CODE_POINT = ord(" ")
_CHARACTERS_PER_BATCH = 1 << 16
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


class LanguageBloomFilters(NamedTuple):
    """Bit-sliced filters: bit ``i`` of ``planes[p, slot]`` belongs to ``languages[8 * p + i]``."""

    languages: tuple[str, ...]
    planes: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter."""
        set_bits = [
            np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in self.planes
        ]
        return (
            np.ravel(set_bits)[: len(self.languages)] / self.planes.shape[1]
        ) ** N_HASHES

    def accepted_shares(self, texts: list[str]) -> np.ndarray:
        """Return the fraction of n-grams that hit the filter, indexed by text and language."""
        n_planes, n_slots = self.planes.shape
        hits = np.zeros((len(texts), n_planes, 8))
        ngram_counts = np.zeros(len(texts))
        for text_indices, hashes in _hash_ngrams(texts):
            rows = slice(text_indices[0], text_indices[-1] + 1)
            n_rows = rows.stop - rows.start
            row_offsets = (text_indices - rows.start) << 8
            slots = [hashes >> shift & n_slots - 1 for shift in _hash_shifts(n_slots)]
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    row_offsets | masks, minlength=n_rows << 8
                ).reshape(-1, 256)
                hits[rows, plane_idx] += mask_counts @ _BYTE_TO_BITS
            ngram_counts[rows] += np.diff(
                text_indices.searchsorted(np.arange(rows.start, rows.stop + 1))
            )
        hits_by_language = hits.reshape(len(texts), 8 * n_planes)[
            :, : len(self.languages)
        ]
        return hits_by_language / np.maximum(ngram_counts, 1)[:, None]


def fit_bloom_filters(
    docs: DataFrame,
    min_frequency: float = MIN_NGRAM_FREQUENCY,
    slot_bits: int = SLOT_BITS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageBloomFilters:
    """Build per-language Bloom filters of frequent n-grams from rows with a non-null ``lang``.

    An n-gram is included if its relative frequency in its language is at least ``min_frequency``.
    This caps a filter at ``1 / min_frequency`` n-grams, so a large corpus cannot saturate it.
    Each language takes ``2 ** slot_bits`` bits on every worker, so exceeding ``max_languages``
    raises ``ValueError``. Languages are ordered by descending text volume, then by name.
    """
    labelled = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), sanitised_text()
    )
    partial_counts = labelled.mapInArrow(
        _count_partition_ngrams, "lang string, gram bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "n-grams"
    )
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    totals = sizes.orderBy(desc("n"), "lang").take(max_languages + 1)
    if len(totals) > max_languages:
        raise ValueError(
            f"The column lang has over {max_languages} values; are they languages?"
        )

    thresholds = [
        (lang, i, min_frequency * total) for i, (lang, total) in enumerate(totals)
    ]
    thresholds_df = create_small_dataframe(
        docs.sparkSession, thresholds, "lang string, no int, floor double"
    )
    n_slots = 1 << slot_bits
    slots_sql = ", ".join(
        f"shiftright(gram, {shift}) & {n_slots - 1}" for shift in _hash_shifts(n_slots)
    )
    slot_masks = (
        counts.join(broadcast(thresholds_df), "lang")
        .filter("n >= floor")
        .selectExpr("no div 8 AS plane", f"explode(array({slots_sql})) AS slot", "no")
        .groupBy("plane", "slot")
        .agg(expr("bit_or(shiftleft(1, no % 8))"))
    )
    plane, slot, mask = (column.to_numpy() for column in slot_masks.toArrow().columns)
    planes = np.zeros((-(-len(totals) // 8), n_slots), np.uint8)
    planes[plane, slot] = mask
    return LanguageBloomFilters(tuple(lang for lang, _ in totals), planes)


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the n-gram hit rate corrected for false positives.

    Ties go to the language with more training text. The result is ``und`` with score 0 if the text
    is null or has no letters, or if no languages were fitted. Each row is scored on its full text.
    Empty input returns no rows, and existing columns with the same names are replaced.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(tuple(filters))
    false_positive_rates = filters.false_positive_rates()
    labels = np.array([*filters.languages, UNDETERMINED], object)

    def predict_batch(column: pa.Array) -> dict[str, np.ndarray]:
        texts = column.to_pylist()
        hit_rates = LanguageBloomFilters(*broadcast_filters.value).accepted_shares(
            texts
        )
        corrected = (hit_rates - false_positive_rates) / np.maximum(
            1 - false_positive_rates, 1e-9
        )
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        scores = np.column_stack([corrected, np.where(has_letter, -np.inf, np.inf)])
        return {
            "lang_pred": labels[scores.argmax(axis=1)],
            "score": np.where(has_letter, scores.max(axis=1).clip(0, 1), 0),
        }

    return with_struct_fields(
        docs, per_text(predict_batch, "lang_pred string, score double")
    )


def _hash_shifts(n_slots: int) -> list[int]:
    """Return the bit offsets used to extract slot indices from an n-gram hash."""
    spare_bits = 65 - n_slots.bit_length()
    return [spare_bits * i // (N_HASHES - 1) for i in range(N_HASHES)]


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def generate_counts() -> Iterator[pa.Table]:
        for batch in split_batches(batches):
            groups = pa.table(batch).group_by("lang", use_threads=False)
            for lang, texts in zip(*groups.aggregate([("text", "list")]).columns):
                for _, hashes in _hash_ngrams(texts.as_py(), CHUNK_BYTES):
                    distinct, counts = np.unique(hashes, return_counts=True)
                    yield pa.table(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": distinct,
                            "n": counts,
                        }
                    )

    return partial_sums(generate_counts(), ["lang", "gram"])


def _hash_ngrams(
    texts: list[str], characters_per_batch: int = _CHARACTERS_PER_BATCH
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of sorted text indices and their corresponding n-gram hashes.

    N-grams are taken from lowercased words padded with a space on each side. Words consist only
    of letters and combining marks.
    """
    code_points = map_characters(
        to_code_points("".join(f" {text} " for text in texts)), _normalise_character
    )
    text_indices = np.arange(len(texts)).repeat([len(text) + 2 for text in texts])
    for start in range(0, len(code_points), characters_per_batch):
        chunk = code_points[
            start : start + characters_per_batch + MAX_NGRAM_ORDER - 1
        ].astype(np.uint64)
        is_letter = chunk != _SPACE_CODE_POINT
        hashes = np.zeros(len(chunk), np.uint64)
        in_word = is_letter
        for offset in range(min(MAX_NGRAM_ORDER, len(chunk))):
            n = min(characters_per_batch, len(chunk) - offset)
            hashes = (hashes[:n] + chunk[offset : offset + n]) * ODD_MULTIPLIER
            hashes ^= hashes >> 29
            if offset == 1:
                in_word = is_letter[:-1] | is_letter[1:]
            elif offset:
                in_word = in_word[:n] & is_letter[offset - 1 : offset - 1 + n]
            if len(positions := np.flatnonzero(in_word[:n])):
                yield text_indices.take(positions + start), hashes.take(positions).view(
                    np.int64
                )


def _normalise_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE_CODE_POINT
    )
