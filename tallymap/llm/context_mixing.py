"""Score texts by how well a context-mixing model of the corpus compresses them.

Training counts the bits that follow each 1-, 3- and 5-byte context. The counts are exact and grow
with the corpus, so they are kept in a table. Only a bounded number of the most frequent contexts
are broadcast. For rare contexts, texts are stored in compressed blocks that are never shuffled,
and each block is joined to the log-odds of only the n-grams it contains.

Scoring uses online learning. The context predictors and a match model, which tracks the latest
match within the text, each produce log-odds for every bit. A logistic mixer combines them using a
gate-selected weight set, and an adaptive map calibrates the result. Both are updated after every
64 bytes and reset every 16 KB, so a score is independent of the other texts being scored.

The model reads UTF-8 bytes, with A-Z lowercased and ASCII whitespace mapped to spaces, followed by
an end-of-text marker. Its probabilities therefore sum to at most 1 over all such texts.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    nullif,
    shiftright,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymap.llm.bit_mixer import (
    ContextIndex,
    Lanes,
    Predictors,
    code_lengths,
    count_ngrams,
    build_lanes,
    find_run_starts,
)
from tallymap.llm.texts import chunks, merge_partition_counts, sanitised_text
from tallymap.operators.skew import disable_broadcast, salted_join
from tallymap.storage import materialize, materialize_bucketed, drop_scratch_tables

MAX_FREQUENT_NGRAMS = 1 << 20

_NGRAMS_PER_BATCH = 1 << 16
_TEXT_BYTES_PER_BLOCK = 5 << 20
_CODE_LENGTH_SCHEMA = "struct<n_bytes: bigint, bits: double>"
_COUNTS_SCHEMA = "stem bigint, counts array<struct<gram: bigint, n: bigint>>"
_LOG_ODDS_SCHEMA = "block bigint, gram bigint, log_odds bigint, trusted boolean"
_NORMALISATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)


class ContextModel(NamedTuple):
    """In-memory predictors for frequent contexts, and a materialized table of any rare ones.

    ``rare`` has one row per ``context``, with its n-gram ``counts``.
    """

    frequent: Predictors
    rare: DataFrame | None = None


def train_predictors(
    docs: DataFrame, max_frequent_grams: int = MAX_FREQUENT_NGRAMS
) -> ContextModel:
    """Train a model by counting the bytes that follow each context across all texts.

    At most ``max_frequent_grams`` n-grams (17 bytes each) are collected to the driver. This limit
    affects the query plan but never the scores. Duplicate rows are counted each time, and empty
    input gives even odds for every bit.
    """
    by_context = (
        docs.select(sanitised_text())
        .mapInArrow(_count_partition_ngrams, _COUNTS_SCHEMA)
        .repartition("stem")
        .select("stem", inline("counts"))
        .groupBy("stem", "gram")
        .agg(F.sum("n").alias("n"))
        .groupBy("stem", shiftright("gram", 8).alias("context"))
        .agg(
            collect_list(struct("gram", "n")).alias("counts"),
            floor(4 * log2(F.sum("n"))).alias("level"),
        )
        .drop("stem")
    )
    context_counts = materialize(by_context, "context-counts")

    levels = sorted(
        context_counts.groupBy("level").agg(F.sum(size("counts"))).collect(),
        reverse=True,
    )
    cumulative_sizes = accumulate(n_grams for _, n_grams in levels)
    frequent_levels = [
        row.level for row, n in zip(levels, cumulative_sizes) if n <= max_frequent_grams
    ]
    is_frequent = col("level") >= min(frequent_levels, default=math.inf)
    counts = context_counts.where(is_frequent).select(inline("counts")).toArrow()
    frequent = Predictors.from_counts(*(column.to_numpy() for column in counts.columns))
    if len(frequent_levels) < len(levels):
        return ContextModel(frequent, context_counts.where(~is_frequent).drop("level"))
    drop_scratch_tables(context_counts)
    return ContextModel(frequent)


def with_code_lengths(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Add ``n_bytes``, ``bits_per_byte`` and ``log10_probability`` columns.

    The end-of-text marker counts as a byte, so null or empty text has length 1. Duplicate rows get
    the same score. Empty input returns no rows, and existing columns with these names are replaced.
    If the model has rare contexts, one compressed copy of the rows is materialized. The rows are
    never shuffled.
    """
    frequent_bc = docs.sparkSession.sparkContext.broadcast(model.frequent)
    if model.rare is None:
        score_udf = arrow_udf(
            lambda texts: _compute_code_lengths(texts, frequent_bc.value),
            _CODE_LENGTH_SCHEMA,
        )
        scored = docs.select(
            struct("*").alias("row"), score_udf(sanitised_text()).alias("coded")
        )
    else:
        scored = _compute_code_lengths_by_block(docs, frequent_bc, model.rare)
    row = (
        col("row")
        .withField("n_bytes", col("coded.n_bytes"))
        .withField("bits_per_byte", col("coded.bits") / col("coded.n_bytes"))
        .withField("log10_probability", -col("coded.bits") * math.log10(2))
    )
    return scored.select(row.alias("row")).select("row.*")


def _build_normalised_lanes(texts: pa.Array) -> Iterator[Lanes]:
    return build_lanes(
        text.as_buffer().to_pybytes().translate(_NORMALISATION_TABLE) for text in texts
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams, grouped by ``stem`` (the n-gram without its three low bytes).

    Shuffles have a high per-row overhead, so a few large rows are cheaper than one per n-gram.
    """
    partials = (
        count_ngrams(lanes)
        for batch in batches
        for lanes in _build_normalised_lanes(batch["text"])
    )
    for merged in merge_partition_counts(
        (pa.table(list(pair), ["gram", "n"]) for pair in partials), _merge_sorted_counts
    ):
        stems = merged["gram"].to_numpy() >> 24
        starts = find_run_starts(stems)
        offsets = np.r_[starts, len(merged)].astype(np.int32)
        counts = pa.ListArray.from_arrays(offsets, merged.to_struct_array())
        rows = pa.record_batch({"stem": stems[starts], "counts": counts})
        batch_bounds = [*find_run_starts(starts // _NGRAMS_PER_BATCH), len(rows)]
        yield from (rows[start:stop] for start, stop in pairwise(batch_bounds))


def _merge_sorted_counts(tables: list[pa.Table]) -> pa.Table:
    """Sum counts by n-gram. The tables are already sorted, so a stable sort only has to merge them."""
    grams, counts = (
        np.concatenate([table[name] for table in tables]) for name in ("gram", "n")
    )
    sort_indices = grams.argsort(kind="stable")
    grams = grams.take(sort_indices)
    counts = counts.take(sort_indices)
    starts = find_run_starts(grams)
    return pa.table({"gram": grams.take(starts), "n": np.add.reduceat(counts, starts)})


def _compute_code_lengths(texts: pa.Array, predictors: Predictors) -> pa.StructArray:
    bits = np.zeros(len(texts))
    for lanes in _build_normalised_lanes(texts):
        np.add.at(bits, lanes.text_no, code_lengths(lanes, predictors))
    n_bytes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    return pa.StructArray.from_arrays([n_bytes, bits], ["n_bytes", "bits"])


def _compute_code_lengths_by_block(
    docs: DataFrame, frequent_bc: Broadcast, rare: DataFrame
) -> DataFrame:
    """Return each ``row`` with its code length in ``coded``, using frequent and rare contexts."""
    aliases = [f"column_{i}" for i in range(len(docs.columns))]
    text_col_index = [name.lower() for name in docs.columns].index("text")
    repaired_text = nullif(sanitised_text(), col("text").cast("string"))
    rows = docs.select("*", repaired_text).toDF(*aliases, "repaired")
    schema = StructType(list(rows.schema)).add(
        "coded", StructType.fromDDL(_CODE_LENGTH_SCHEMA)
    )

    def get_texts(batch: pa.RecordBatch) -> pa.Array:
        return pc.coalesce(
            batch["repaired"], batch[text_col_index].cast(pa.string(), safe=False)
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context_index = ContextIndex(frequent_bc.value)
        for batch in batches:
            texts = get_texts(batch)
            for chunk in chunks(texts, _TEXT_BYTES_PER_BLOCK):
                missing = [
                    context_index.unknown_grams(lanes)
                    for lanes in _build_normalised_lanes(texts[chunk])
                ]
                grams = pc.unique(np.concatenate(missing))
                gram_list = pa.ListArray.from_arrays([0, len(grams)], grams)
                yield pa.record_batch(
                    {"rows": [_compress_batch(batch[chunk])], "grams": gram_list}
                )

    def score_block(block: pa.Table, rare_odds: pa.Table) -> pa.Table:
        batch = pa.ipc.open_stream(block["rows"][0].as_buffer()).read_next_batch()
        rare_fields = (
            rare_odds[name].to_numpy() for name in ("gram", "log_odds", "trusted")
        )
        scores = _compute_code_lengths(
            get_texts(batch), frequent_bc.value.including(*rare_fields)
        )
        return pa.table(batch.append_column("coded", scores)).cast(
            to_arrow_schema(schema)
        )

    packed = rows.mapInArrow(pack_blocks, "rows binary, grams array<bigint>")
    # Materialize immediately so that block IDs stay stable across task retries.
    with_ids = packed.withColumn("block", monotonically_increasing_id())
    blocks = materialize_bucketed(with_ids, "block", "text-blocks")
    rare_odds = _lookup_rare_log_odds(
        blocks.select("block", explode("grams").alias("gram")), rare
    )
    cogrouped = (
        blocks.select("block", "rows")
        .groupBy("block")
        .cogroup(rare_odds.groupBy("block"))
    )
    row = struct(
        *(col(alias).alias(name) for alias, name in zip(aliases, docs.columns))
    )
    return cogrouped.applyInArrow(score_block, schema).select(row.alias("row"), "coded")


def _compress_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _lookup_rare_log_odds(block_grams: DataFrame, rare: DataFrame) -> DataFrame:
    """Look up the nearest known n-gram and its log-odds for each ``block`` and rare-context ``gram``.

    Each lookup returns one fixed-size row, however many distinct bytes have followed the context.
    """

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (field.to_numpy() for field in batch["counts"].flatten().flatten())
            predictors = Predictors.from_counts(*counts)
            indices, _ = predictors.nearest(batch["gram"].to_numpy())
            grams, log_odds, trusted = (field.take(indices) for field in predictors)
            columns = {
                "gram": grams,
                "log_odds": log_odds.view(np.int64),
                "trusted": trusted,
            }
            yield pa.record_batch({"block": batch["block"], **columns})

    with_context = block_grams.withColumn("context", shiftright("gram", 8))
    joined = salted_join(
        with_context, disable_broadcast(rare), ["context"], spread_by=["block"]
    )
    return joined.drop("context").mapInArrow(lookup_partition, _LOG_ODDS_SCHEMA)
