"""Quality filter that rejects texts based on their fraction of repeated content.

The metrics and thresholds follow Rae et al., "Scaling language models", 2021, table A1. Character
fractions count only characters within words, and word comparison is exact and case-sensitive.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymap.llm.texts import (
    ODD_MULTIPLIER,
    group_by_text,
    per_text,
    mix_hash64,
    split_words,
    with_struct_fields,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
# Maximum fraction of characters in a text's most frequent n-gram, by n-gram length.
TOP_NGRAM_THRESHOLDS = {2: 0.20, 3: 0.18, 4: 0.16}
# Maximum fraction of characters in n-grams that duplicate earlier ones, by n-gram length.
DUPLICATE_NGRAM_THRESHOLDS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition filter thresholds. The first three define a coarse check on word counts."""

    min_words: int = 20
    window_words: int = 8
    repeated_words_percent: int = 30
    repeated_lines: float = 0.30
    repeated_line_characters: float = 0.20
    top_grams: Mapping[int, float] = field(default_factory=TOP_NGRAM_THRESHOLDS.copy)
    repeated_grams: Mapping[int, float] = field(
        default_factory=DUPLICATE_NGRAM_THRESHOLDS.copy
    )

    def limits(self) -> dict[str, float]:
        """Return the maximum allowed value of each fraction, keyed by column name."""
        return {
            "dup_line_share": self.repeated_lines,
            "dup_line_char_share": self.repeated_line_characters,
            **{f"top_{n}gram_share": limit for n, limit in self.top_grams.items()},
            **{f"dup_{n}gram_share": limit for n, limit in self.repeated_grams.items()},
        }


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add counts, the fractions in ``rules.limits()`` and the filter result, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: words, their code points, ``SYMBOL_PATTERN`` hits.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any repeated window, including its first occurrence.
    - ``base_failed``: too few words, or too many of them in repeated windows.
    - ``exceeded``: the fractions above their limit. A fraction equal to its limit passes.
    - ``kept``: all checks passed. A null or empty text has fractions of 0 and fails ``min_words``.

    Ties for the top n-gram are broken by most characters, then earliest position. An n-gram that
    occurs only once is not counted. Each row is measured in full and independently of the others.
    Empty input returns no rows, and added columns replace any of the same name.
    """
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    fields = [
        *(f"{name} bigint" for name in count_columns),
        "base_failed boolean, kept boolean, exceeded array<string>",
        *(f"{name} double" for name in rules.limits()),
    ]
    return with_struct_fields(
        docs, per_text(partial(_measure, rules), ", ".join(fields))
    )


class _WordBatch:
    """The words of a batch of texts, stored as flat arrays."""

    def __init__(self, texts: pa.Array):
        self.n_texts = len(texts)
        self.text_no, words = split_words(texts)
        self.sizes = pc.utf8_length(words).to_numpy()
        self.codes = mix_hash64(words.dictionary_encode().indices.to_numpy())

    def per_text(
        self, indices: np.ndarray | slice, weighted: bool = False
    ) -> np.ndarray:
        """Count the selected words in each text, or their characters if ``weighted``."""
        weights = self.sizes[indices] if weighted else None
        return np.bincount(self.text_no[indices], weights, self.n_texts).astype(
            np.int64
        )

    def covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the indices of the words covered by the n-grams that begin at ``starts``."""
        is_covered = np.zeros(len(self.codes), bool)
        for offset in range(length):
            is_covered[starts + offset] = True
        return np.flatnonzero(is_covered)

    def repeated_grams(
        self, max_length: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length, the starts of n-grams repeated in a text, and where each first occurs.

        A rolling hash is extended by one word per length, only for the n-grams that still repeat.
        """
        text_ends = np.cumsum(self.per_text(slice(None)))
        starts = np.arange(len(self.codes))
        hashes = mix_hash64(~self.text_no)
        for length in range(1, max_length + 1):
            in_bounds = starts + length <= text_ends[self.text_no[starts]]
            starts = starts[in_bounds]
            hashes = (
                hashes[in_bounds] * ODD_MULTIPLIER + self.codes[starts + length - 1]
            )
            ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            first_starts = np.full(len(ngram_ids), len(self.codes))
            starts = starts[is_repeated]
            hashes = hashes[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
            np.minimum.at(first_starts, ngram_ids, starts)
            yield length, starts, first_starts[ngram_ids]

    def of_top_gram(
        self, starts: np.ndarray, first_starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Filter ``starts`` to the occurrences of each text's most frequent n-gram."""
        ngram_starts, counts = np.unique(first_starts, return_counts=True)
        char_counts = sum(self.sizes[ngram_starts + offset] for offset in range(length))
        ranked = ngram_starts[np.lexsort((ngram_starts, -char_counts, -counts))]
        top_starts = ranked[np.unique(self.text_no[ranked], return_index=True)[1]]
        return starts[np.isin(first_starts, top_starts)]


def _measure(
    rules: RepetitionRules, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    words = _WordBatch(texts)
    n_words = words.per_text(slice(None))
    word_chars = words.per_text(slice(None), weighted=True)
    n_lines, n_dup_lines, dup_line_chars = _compute_line_stats(texts)

    def compute_char_fraction(starts: np.ndarray, length: int) -> np.ndarray:
        return words.per_text(
            words.covered(starts, length), weighted=True
        ) / word_chars.clip(1)

    fractions = {
        "dup_line_share": n_dup_lines / n_lines.clip(1),
        "dup_line_char_share": dup_line_chars / word_chars.clip(1),
    }
    max_length = max([rules.window_words, *rules.top_grams, *rules.repeated_grams])
    for n, starts, first_starts in words.repeated_grams(max_length):
        if n in rules.top_grams:
            fractions[f"top_{n}gram_share"] = compute_char_fraction(
                words.of_top_gram(starts, first_starts, n), n
            )
        if n in rules.repeated_grams:
            fractions[f"dup_{n}gram_share"] = compute_char_fraction(
                starts[starts > first_starts], n
            )
        if n == rules.window_words:
            n_repeat_words = words.per_text(words.covered(starts, n))

    limits = rules.limits()
    exceeds_limit = np.column_stack(
        [fractions[name] > limit for name, limit in limits.items()]
    )
    text_idx, limit_idx = np.nonzero(exceeds_limit)
    too_repetitive = 100 * n_repeat_words > rules.repeated_words_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    return fractions | {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & ~exceeds_limit.any(axis=1),
        "exceeded": group_by_text(
            text_idx, pa.array(list(limits)).take(limit_idx), len(texts)
        ),
    }


def _compute_line_stats(texts: pa.Array) -> np.ndarray:
    """Count each text's non-blank lines, duplicate lines and word characters in duplicate lines."""
    counts = np.zeros((3, len(texts)), np.int64)
    for i, text in enumerate(texts):
        lines = [
            line for line in text.as_buffer().to_pybytes().split(b"\n") if line.strip()
        ]
        duplicates = Counter(lines) - Counter(set(lines))
        char_counts = (
            n * len(b"".join(line.split()).decode()) for line, n in duplicates.items()
        )
        counts[:, i] = len(lines), duplicates.total(), sum(char_counts)
    return counts
