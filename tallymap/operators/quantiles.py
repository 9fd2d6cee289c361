"""Exact quantiles in bounded memory.

Unlike Spark's exact percentile functions, these do not gather every distinct value in one task.
Quantiles use the nearest-rank method: of ``n`` ascending values, the result is the one at rank
``ceil(percent * n / 100)``. The median of 1, 2, 3, 4 is therefore 2.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, struct, when

from tallymap.functions.columns import quoted
from tallymap.operators.ordering import running_totals

_BINS_PER_DOUBLING = 256
_BINS_PER_REFINEMENT = 4096


class Quantiles(NamedTuple):
    """The value count and the value at each requested percentile."""

    n_values: int
    values: list[int | float | None]


class _RankInRange(NamedTuple):
    """The ``rank``-th smallest of the values from ``low`` to ``high``."""

    low: int | float
    high: int | float
    rank: int


def exact_quantiles(
    rows: DataFrame, column: str, percents: Sequence[float], weight: str | None = None
) -> Quantiles:
    """Compute quantiles of a numeric column's finite values, counting each row ``weight`` times.

    The first scan counts values in logarithmic bins, which is enough for small integers. Later
    scans subdivide only the bins containing a target rank, until each has one distinct value.
    A 32-bit column needs at most three scans, and only bin counts are collected to the driver.
    """
    values_df = rows.selectExpr(
        f"{quoted(column)} AS value", f"{quoted(weight) if weight else 1} AS weight"
    ).filter("abs(double(value)) < double('inf')")
    log_bin = (
        f"floor(signum(value) * log2(1 + abs(double(value))) * {_BINS_PER_DOUBLING})"
    )
    bins = _count_bins(values_df, expr(log_bin))
    n_values = sum(count for _, _, count in bins)
    if not n_values:
        return Quantiles(0, [None] * len(percents))

    ranks = (
        max(1, math.ceil(Fraction(str(percent)) * n_values / 100))
        for percent in percents
    )
    positions = [
        _narrow_to_bin(_RankInRange(-math.inf, math.inf, rank), bins) for rank in ranks
    ]
    while unresolved_ranges := {
        (low, high) for low, high, _ in positions if low < high
    }:
        bins = _count_bins(
            values_df,
            coalesce(*(_equal_width_bin(*bounds) for bounds in unresolved_ranges)),
        )
        positions = [
            _narrow_to_bin(pos, bins) if pos.low < pos.high else pos
            for pos in positions
        ]
    return Quantiles(n_values, [position.low for position in positions])


def lower_median(
    rows: DataFrame, column: str, weight: str | None = None
) -> int | float | None:
    """Return the exact lower median of a column, or None if it has no values."""
    return exact_quantiles(rows, column, [50], weight).values[0]


def lower_median_by(
    rows: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Return the keys and exact ``median`` per group with values, for any group count or size."""
    frequencies_df = (
        rows.filter(col(column).isNotNull())
        .groupBy(*keys, col(column).alias("median"))
        .agg(F.sum(weight or lit(1)).alias("n"))
    )
    return (
        running_totals(frequencies_df, keys, "median", ["n"])
        .filter("2 * (n_so_far - n) < n_total AND n_total <= 2 * n_so_far")
        .select(*keys, "median")
    )


def _count_bins(values: DataFrame, bin_expr: Column) -> list[tuple]:
    """Collect the min, max and weighted count of every bin, in ascending order."""
    bins_df = (
        values.withColumn("bin", bin_expr)
        .filter("bin IS NOT NULL")
        .groupBy("bin")
        .agg(F.min("value"), F.max("value"), F.sum("weight"))
    )
    return sorted(row[1:] for row in bins_df.collect())


def _equal_width_bin(low: int | float, high: int | float) -> Column:
    """Return the equal-width bin for values from ``low`` to ``high``, and null otherwise."""
    value = col("value")
    bin_index = floor((value - low) / (high - low) * _BINS_PER_REFINEMENT)
    return when(
        value.between(low, high), struct(lit(low).alias("low"), bin_index.alias("step"))
    )


def _narrow_to_bin(position: _RankInRange, bins: list[tuple]) -> _RankInRange:
    """Return the bounds of the bin containing ``position`` and its rank within that bin."""
    bins_in_range = [
        bin_stats for bin_stats in bins if position.low <= bin_stats[0] <= position.high
    ]
    cumulative_counts = list(accumulate(count for _, _, count in bins_in_range))
    index = bisect_left(cumulative_counts, position.rank)
    low, high, count = bins_in_range[index]
    return _RankInRange(low, high, position.rank - (cumulative_counts[index] - count))
