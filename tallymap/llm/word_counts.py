"""A unigram model with add-one smoothing, used as a baseline for stronger language models.

A text is tokenised into ASCII-lowercased words followed by one end token. The vocabulary is
exact and grows with the corpus, so it stays in a DataFrame. A bounded number of the most frequent
words are broadcast, so only rare words need a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from tallymap.llm.texts import (
    split_batches,
    group_by_text,
    partial_sums,
    per_text,
    split_words,
    sanitised_text,
)
from tallymap.operators.skew import salted_join
from tallymap.storage import materialize

MAX_FREQUENT_WORDS = 1 << 19
END_TOKEN = ""

_MAX_FREQUENT_WORD_BYTES = 32
_BYTES_PER_CALL = 4 << 20
_RARE_WORDS_SCHEMA = "array<struct<word: string, n: bigint>>"
_LOOKUP_SCHEMA = (
    f"n_tokens bigint, n_known bigint, log_counts double, rare {_RARE_WORDS_SCHEMA}"
)


class WordCounts(NamedTuple):
    """A materialised (``word``, ``count``) table with its totals and most frequent words."""

    table: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: pa.Table


def count_words(
    docs: DataFrame, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> WordCounts:
    """Count tokens across all rows. ``max_frequent_words`` affects execution, not scores."""
    partial_counts = docs.select(sanitised_text()).mapInArrow(
        _count_partition_words, "word string, n bigint"
    )
    # Counts are pre-aggregated per task, so repartition first to skip Spark's map-side aggregation.
    by_word = partial_counts.repartition("word").groupBy("word")
    counts = materialize(by_word.agg(F.sum("n").alias("count")), "word-counts")

    frequency_bin = floor(4 * log2("count"))
    histogram = sorted(
        counts.groupBy(frequency_bin).agg(count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    cumulative_words = accumulate(n_words for _, n_words, _ in histogram)
    top_bins = [
        row[0] for row, n in zip(histogram, cumulative_words) if n <= max_frequent_words
    ]
    is_short = octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    frequent_words = counts.filter(
        (frequency_bin >= min(top_bins, default=math.inf)) & is_short
    )
    n_tokens = sum(row[2] for row in histogram)
    n_distinct = sum(row[1] for row in histogram)
    return WordCounts(
        counts, n_tokens, n_distinct, frequent_words.toArrow().combine_chunks()
    )


def compute_unigram_scores(docs: DataFrame, counts: WordCounts) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and ``unigram_score``, and drop the ``text`` column.

    The score sums ``log10((count + 1) / (n_tokens + n_distinct + 1))`` over a text's tokens,
    using the model's totals. A null or empty text contains only the end token.
    """
    frequent_words = docs.sparkSession.sparkContext.broadcast(counts.frequent)
    token_stats = per_text(
        lambda texts: _score_frequent_tokens(texts, frequent_words.value),
        _LOOKUP_SCHEMA,
        _BYTES_PER_CALL,
    )
    row = struct("*").dropFields("text", "n_tokens", "n_known", "unigram_score")
    scored = docs.select(row.alias("row"), token_stats.alias("words"))
    # Materialise immediately so that the generated row ids stay stable across task retries.
    scored = materialize(
        scored.withColumn("row_no", monotonically_increasing_id()), "scores"
    )
    rare_words = scored.select("row_no", inline("words.rare"))
    rare_word_scores = (
        salted_join(rare_words, counts.table, ["word"], spread_by=["row_no"])
        .groupBy("row_no")
        .agg(
            F.sum("n").alias("n_known"), expr("sum(n * log10(count + 1)) AS log_counts")
        )
    )
    log_total = math.log10(counts.n_tokens + counts.n_distinct + 1)
    log_counts = col("words.log_counts") + zeroifnull("log_counts")
    return scored.join(rare_word_scores, "row_no", "left").select(
        "row.*",
        "words.n_tokens",
        (col("words.n_known") + zeroifnull("n_known")).alias("n_known"),
        (log_counts - col("words.n_tokens") * log_total).alias("unigram_score"),
    )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    text_indices, words = split_words(pc.ascii_lower(texts))
    end_tokens = pa.repeat(pa.scalar(END_TOKEN, words.type), len(texts))
    return np.r_[text_indices, np.arange(len(texts))], pa.concat_arrays(
        [words, end_tokens]
    )


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_counts = (
        _tokenise(b["text"])[1].value_counts()
        for b in split_batches(batches, _BYTES_PER_CALL)
    )
    return partial_sums(
        (pa.table(counts.flatten(), ["word", "n"]) for counts in batch_counts), ["word"]
    )


def _score_frequent_tokens(
    texts: pa.Array, frequent_words: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """Score each text's frequent tokens and list its rare tokens with their occurrence counts."""
    text_indices, tokens = _tokenise(texts)
    dict_array = tokens.dictionary_encode()
    # Probe the batch's distinct words with the larger frequent set to keep the hash table small.
    dict_indices = pc.index_in(frequent_words["word"], dict_array.dictionary)
    counts = np.zeros(len(dict_array.dictionary))
    counts[dict_indices.drop_null().to_numpy()] = (
        frequent_words["count"].filter(dict_indices.is_valid()).to_numpy()
    )
    log_counts = np.log10(counts + 1).take(dict_array.indices)
    is_rare = log_counts == 0
    rare_counts = (
        pa.table({"text_no": text_indices[is_rare], "word": tokens.filter(is_rare)})
        .group_by(["text_no", "word"], use_threads=False)
        .aggregate([([], "count_all")])
        .sort_by("text_no")
    )
    fields = [rare_counts[name].combine_chunks() for name in ("word", "count_all")]
    rare_structs = pa.StructArray.from_arrays(fields, ["word", "n"])
    return {
        "n_tokens": np.bincount(text_indices, minlength=len(texts)),
        "n_known": np.bincount(text_indices[~is_rare], minlength=len(texts)),
        "log_counts": np.bincount(text_indices, log_counts, len(texts)),
        "rare": group_by_text(
            rare_counts["text_no"].to_numpy(), rare_structs, len(texts)
        ),
    }
