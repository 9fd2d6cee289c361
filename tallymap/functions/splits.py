"""Deterministic train/test splits and cross-validation fold assignment.

Assignments are based on a hash of the row key and a seed, so they do not depend on row order,
partitioning or task retries, and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, floor, lit, shiftrightunsigned, xxhash64

from tallymap.functions.columns import quoted

SEED = 42
TEST_FRACTION = 0.3
N_FOLDS = 3

_COPIES_PER_RUN = 100_000


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Number duplicate rows from 1 in ``copy_no`` so that all columns together form a unique key.

    Intended for tables without a key. Requires one shuffle, with duplicates aggregated to counts.
    """
    columns = [quoted(name) for name in df.columns]
    chunk_size = _COPIES_PER_RUN
    copy_no = expr(
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, _copies)))"
    )
    return (
        df.groupBy(columns)
        .agg(count("*").alias("_copies"))
        .selectExpr("*", f"explode(sequence(1L, _copies, {chunk_size})) AS _first")
        .withColumn("copy_no", copy_no)
        .drop("_copies", "_first")
    )


def uniform(key_cols: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *key_cols), 11) / 2.0**53


def is_test(
    key_cols: Sequence[str], fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Flag approximately ``fraction`` of all keys as belonging to the test set."""
    return uniform(key_cols, "test", seed) < fraction


def fold(key_cols: Sequence[str], n_folds: int = N_FOLDS, seed: int = SEED) -> Column:
    """Assign each key to a fold from 0 to ``n_folds - 1`` with equal probability."""
    return floor(uniform(key_cols, "fold", seed) * n_folds).cast("int")
