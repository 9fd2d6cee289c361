"""Bloom filter joins that avoid shuffling wide rows with no match.

When a table is too large to broadcast, a Bloom filter of its keys (two bytes per key) can be
broadcast instead. Rows rejected by the filter skip the shuffle, and the rest are joined exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tallymap.operators.skew import fits_broadcast, key_hash_sql, salted_join
from tallymap.storage import materialize

MAX_FILTER_BYTES = 64 << 20

_BLOCK_BYTES = 4096  # The size of a bitmap in Spark SQL.
_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 3
_BIT_POSITIONS = [
    f"(shiftright(_key_hash, {shift}) & {8 * _BLOCK_BYTES - 1})"
    for shift in (0, 15, 30)
]


def bloom_filter_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_bytes: Column | int = 64,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Compute ``rows.join(table, keys, how)`` on materialized tables (inner or any left join).

    Broadcasts the table if its total ``row_bytes`` is small, and otherwise a Bloom filter of at
    most ``max_filter_bytes``. The default supports 179 million keys at a 25% false positive rate.
    Beyond that, all rows are shuffled. Every strategy returns the same result.
    """
    if fits_broadcast(table, row_bytes):
        return rows.join(broadcast(table), list(keys), how)
    n_keys = table.count()
    target_blocks = math.ceil(n_keys * _BITS_PER_KEY / 8 / _BLOCK_BYTES)
    n_blocks = min(target_blocks, max_filter_bytes // _BLOCK_BYTES)
    if 8 * _BLOCK_BYTES * n_blocks < _MIN_BITS_PER_KEY * n_keys:
        return salted_join(rows, table, keys, how)

    key_hash = key_hash_sql(rows, keys)
    bloom_filter_df = materialize(
        _build_bloom_filter(_with_hash_and_block(table, key_hash, n_blocks)),
        "key-filter",
    )
    probed_df = _with_hash_and_block(rows, key_hash, n_blocks).join(
        broadcast(bloom_filter_df), "_block", "left"
    )
    may_match = expr(
        " AND ".join(f"{_bit_at(position)} <=> 1" for position in _BIT_POSITIONS)
    )
    candidates_df, unmatched_df = (
        probed_df.filter(condition).drop("_key_hash", "_block", "_bits")
        for condition in (may_match, ~may_match)
    )
    joined_df = salted_join(materialize(candidates_df, "suspects"), table, keys, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _with_hash_and_block(rows: DataFrame, key_hash: str, n_blocks: int) -> DataFrame:
    block = pmod(xxhash64("_key_hash"), lit(n_blocks))
    return rows.withColumn("_key_hash", expr(key_hash)).withColumn("_block", block)


def _build_bloom_filter(hashed: DataFrame) -> DataFrame:
    """Build ``_bits`` per ``_block``. Shuffles hashes first, as they are smaller than bitmaps."""
    return (
        hashed.select("_block", "_key_hash")
        .distinct()
        .repartition("_block")
        .selectExpr("_block", f"explode(array({', '.join(_BIT_POSITIONS)})) AS place")
        .groupBy("_block")
        .agg(bitmap_construct_agg("place").alias("_bits"))
    )


def _bit_at(position: str) -> str:
    byte = f"int(conv(hex(substring(_bits, int({position} div 8) + 1, 1)), 16, 10))"
    return f"getbit({byte}, int({position} % 8))"
