"""Sentence-level deduplication of passages across a corpus.

Every passage of a few consecutive sentences is hashed, and the hashes are joined across documents.
The first occurrence of a passage is kept, ordered by document id and then by position. Every
sentence inside any other occurrence is removed.

A quotation may begin and end in the middle of long sentences, and a transcript may have no
punctuation at all. Long sentences are therefore split into clauses by content-defined chunking.
Passages also start and end at clause boundaries, and a clause is removed like a sentence.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallymap.functions.columns import prevent_inlining
from tallymap.llm.texts import (
    split_batches,
    document_key,
    wrap_rows_with_key,
    mix_hash64,
    text_hash,
    sanitised_text,
)
from tallymap.operators.screening import bloom_filter_join
from tallymap.operators.skew import salted_join
from tallymap.storage import materialize, drop_scratch_tables

# A sentence ends at a newline, or end punctuation before whitespace, and includes that whitespace.
_CLOSING_PUNCTUATION_PATTERN = r"""["'”’»)\]]*+"""
_SENTENCE_PATTERN = re.compile(
    rf"(?=\S)(?:[^.!?…。！？\n]++|[.!?…]++(?!{_CLOSING_PUNCTUATION_PATTERN}(?:\s|$)))*+[.!?…。！？]*+{_CLOSING_PUNCTUATION_PATTERN}\s*+"
)
_CLAUSE_DELIMITERS = list(b",;:")
_HASH_COLUMNS = ["high", "low"]
_NULL_ID_SENTINEL = 2**63 - 1
_PASSAGE_SCHEMA = (
    "doc_id long, text_key long, high long, low int, start int, end int, echo boolean"
)
_DEDUPLICATED_TEXT_SCHEMA = (
    "struct<text: string, n_removed_sentences: bigint, n_removed_words: bigint>"
)


class PassageRule(NamedTuple):
    """Length thresholds at which a repeated passage counts as a duplicate, not a coincidence.

    A passage needs ``sentences`` sentences and ``words`` words, which excludes "Yes. No. Yes.".
    With fewer sentences, ``words_alone`` words are enough, and the passage may end mid-sentence.
    A clause has at most ``clause_words`` words, which must not exceed ``words_alone``. Any exact
    duplicate of ``clause_words + words_alone`` words is therefore detected wherever it begins,
    and at most ``clause_words`` of its words remain at either end.
    """

    sentences: int = 3
    words: int = 20
    words_alone: int = 30
    clause_words: int = 20


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Deduplicate passages in ``text``, and add ``n_removed_sentences`` and ``n_removed_words``.

    Only fully removed sentences are counted. Passages are compared by their words, ignoring
    whitespace. A text with nothing to remove is unchanged, including null; a fully removed text
    becomes an empty string. Null ids sort last, and rows with the same id are not deduplicated
    against each other. Empty input returns no rows, and added columns replace any of the same name.

    Only hashes are grouped, with partial aggregation, so a passage shared by a third of the corpus
    costs one row per task. Texts are shuffled only if the removal ranges are too large to
    broadcast, and then only those that pass a Bloom filter of the affected documents.
    """
    if min(rule) < 1 or rule.clause_words > rule.words_alone:
        raise ValueError(
            "A rule's numbers must be positive, and clause_words at most words_alone"
        )
    texts = docs.select(col("doc_id").cast("long"), text_hash(), sanitised_text())
    passages = materialize(
        texts.mapInArrow(partial(_hash_passages, rule), _PASSAGE_SCHEMA),
        "sentence-runs",
    )

    first_in_doc = passages.filter("NOT echo").drop("echo")
    doc_order = coalesce("doc_id", lit(_NULL_ID_SENTINEL))
    hash_stats = first_in_doc.groupBy(_HASH_COLUMNS).agg(
        F.min(doc_order).alias("earliest"), count("*").alias("n")
    )
    shared_hashes = materialize(hash_stats.filter("n > 1").drop("n"), "shared-runs")
    cross_doc_duplicates = salted_join(
        first_in_doc, shared_hashes, _HASH_COLUMNS, spread_by=["doc_id"]
    ).filter(doc_order > col("earliest"))
    duplicates = cross_doc_duplicates.unionByName(
        passages.filter("echo"), allowMissingColumns=True
    )
    removal_ranges = materialize(_merge_removal_ranges(duplicates), "cuts")
    drop_scratch_tables(passages, shared_hashes)

    row_bytes = 96 + 8 * size("starts")
    joined = bloom_filter_join(
        wrap_rows_with_key(docs),
        removal_ranges,
        ["document"],
        "left",
        row_bytes=row_bytes,
    )
    rewrite_input = joined.withColumn(
        "text", when(isnotnull("starts"), col("row.text"))
    )
    rewritten = arrow_udf(_rewrite_texts, _DEDUPLICATED_TEXT_SCHEMA)(
        sanitised_text(), "starts", "ends"
    )
    updated_row = (
        col("row")
        .withField("text", coalesce("new.text", "row.text"))
        .withField("n_removed_sentences", col("new.n_removed_sentences"))
        .withField("n_removed_words", col("new.n_removed_words"))
    )
    return (
        rewrite_input.withColumn("new", rewritten)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def split_sentences(text: str) -> list[str]:
    """Split a text into sentences. Concatenating them restores it, minus leading whitespace."""
    return _SENTENCE_PATTERN.findall(text)


def _find_clause_starts(
    words: Sequence[bytes], bounds: np.ndarray, max_words: int
) -> np.ndarray:
    """Return the word indices where clauses start inside the sentences delimited by ``bounds``.

    Each window of ``max_words`` word boundaries selects one by its preceding word, preferring a
    trailing clause delimiter, then the lowest hash. Identical windows split alike in any context.
    """
    if len(words) <= max_words:
        return np.empty(0, np.int64)
    has_delimiter = np.isin([word[-1] for word in words], _CLAUSE_DELIMITERS)
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) >> 3
    ranks = np.r_[0, (2 - has_delimiter) << 29 | hashes]
    ranks[bounds] = 0
    window_minima = sliding_window_view(
        ranks << 32 | np.arange(len(ranks)), max_words
    ).min(axis=1)
    return np.unique(window_minima[window_minima >> 32 > 0] & 0xFFFFFFFF)


def _find_minimal_passages(
    bounds: np.ndarray, clause_starts: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted word ranges of the shortest passages that start or end at a clause boundary.

    Every longer passage is covered by the minimal ones it contains, so only these are compared.
    """
    indices = np.arange(len(bounds))
    max_length = rule.words_alone
    end_idx = np.maximum(
        indices + rule.sentences, bounds.searchsorted(bounds + rule.words)
    )
    start_idx = np.minimum(
        indices - rule.sentences, bounds.searchsorted(bounds - rule.words + 1) - 1
    )
    padded = np.r_[-max_length, bounds, bounds[-1] + max_length]
    forward_lengths = np.minimum(
        padded.take(end_idx + 1, mode="clip") - bounds, max_length
    )
    backward_lengths = np.minimum(
        bounds - padded.take(start_idx + 1, mode="clip"), max_length
    )
    starts = np.r_[
        bounds, bounds - backward_lengths, clause_starts, clause_starts - max_length
    ]
    lengths = np.r_[
        forward_lengths, backward_lengths, np.full(2 * len(clause_starts), max_length)
    ]
    in_bounds = (starts >= 0) & (starts + lengths <= bounds[-1])
    starts, lengths = np.divmod(
        np.unique(starts[in_bounds] * (max_length + 1) + lengths[in_bounds]),
        max_length + 1,
    )
    return starts, starts + lengths


def _hash_passages(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's 96-bit hash and the word range of its complete clauses in the text.

    ``echo`` flags passages that already occurred earlier in the same text.
    """
    for batch in split_batches(batches):
        sentences_by_text = [
            split_sentences(text) for text in batch["text"].to_pylist()
        ]
        sentences = [
            " ".join(sentence.split()).encode()
            for text_sentences in sentences_by_text
            for sentence in text_sentences
        ]
        normalised = b" ".join([*sentences, b""])
        bounds = np.cumsum([0, *(sentence.count(b" ") + 1 for sentence in sentences)])
        text_bounds = bounds[np.cumsum([0, *map(len, sentences_by_text)])]
        clause_starts = _find_clause_starts(
            normalised.split(), bounds, rule.clause_words
        )
        starts, ends = _find_minimal_passages(bounds, clause_starts, rule)
        text_idx = text_bounds.searchsorted(starts, "right") - 1
        in_one_text = ends <= text_bounds[text_idx + 1]
        starts = starts[in_one_text]
        ends = ends[in_one_text]
        text_idx = text_idx[in_one_text]

        offsets = np.r_[
            0, np.flatnonzero(np.frombuffer(normalised, np.uint8) == ord(" ")) + 1
        ]
        byte_ranges = zip(offsets[starts].tolist(), offsets[ends].tolist())
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(normalised[start:end])
                for start, end in byte_ranges
            ]
        )
        high, low = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        is_duplicate = np.ones(len(starts), bool)
        is_duplicate[np.unique(high + mix_hash64(text_idx), return_index=True)[1]] = (
            False
        )

        clause_bounds = np.union1d(bounds, clause_starts)
        clause_ranges = clause_bounds[
            np.stack(
                [
                    clause_bounds.searchsorted(starts),
                    clause_bounds.searchsorted(ends + 1) - 1,
                ]
            )
        ]
        start, end = (clause_ranges - text_bounds[text_idx]).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "text_key": batch["text_key"].take(text_idx),
                "high": high.astype(np.int64),
                "low": low.astype(np.int32),
                "start": start,
                "end": end,
                "echo": is_duplicate,
            }
        )


def _merge_removal_ranges(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into ``starts`` and ``ends`` arrays per ``document``."""
    ranges_by_document = (
        duplicates.groupBy(document_key())
        .agg(collect_set(struct("start", "end")).alias("ranges"))
        .withColumn("starts", prevent_inlining(sort_array("ranges.start")))
        .withColumn("ends", prevent_inlining(sort_array("ranges.end")))
    )
    return ranges_by_document.selectExpr(
        "document",
        "filter(starts, (at, no) -> coalesce(at > get(ends, no - 1), true)) AS starts",
        "filter(ends, (at, no) -> coalesce(at < get(starts, no + 1), true)) AS ends",
    )


def _rewrite_texts(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    inputs = zip(texts, starts.to_pylist(), ends.to_pylist())
    rows = [
        _remove_word_ranges(text.as_py(), *ranges) if all(ranges) else (None, 0, 0)
        for text, *ranges in inputs
    ]
    fields = {
        "text": pa.string(),
        "n_removed_sentences": pa.int64(),
        "n_removed_words": pa.int64(),
    }
    return pa.array(rows, pa.struct(fields))


def _remove_word_ranges(
    text: str, starts: Sequence[int], ends: Sequence[int]
) -> tuple[str, int, int]:
    """Remove word ranges from a text, preserving a line break where a removed range had one."""
    sentences = split_sentences(text)
    indent = len(text) - len(text.lstrip())
    bounds = list(
        accumulate((len(sentence.split()) for sentence in sentences), initial=0)
    )
    offsets = list(accumulate(map(len, sentences), initial=indent))

    def get_char_offset(word_idx: int) -> int:
        i = bisect_left(bounds, word_idx)
        if bounds[i] == word_idx:
            return offsets[i]
        return offsets[i] - len(
            sentences[i - 1].split(None, word_idx - bounds[i - 1])[-1]
        )

    parts, cursor, n_sentences = [], 0, 0
    for start, end in zip(starts, ends):
        char_start = get_char_offset(start)
        char_end = get_char_offset(end)
        part, cursor = text[cursor:char_start], char_end
        stripped = part.rstrip()
        needs_newline = (
            stripped
            and "\n" in text[char_start:char_end]
            and "\n" not in part[len(stripped) :]
        )
        parts.append(stripped + "\n" if needs_newline else part)
        n_sentences += max(
            bisect_right(bounds, end) - bisect_left(bounds, start) - 1, 0
        )
    result = "".join([*parts, text[cursor:]])
    return (
        result if cursor < len(text) else result.rstrip(),
        n_sentences,
        sum(ends) - sum(starts),
    )
