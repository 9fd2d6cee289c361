"""Data profiling: typed statistics, null counts, frequencies and histograms.

The optional ``weight`` column is a frequency weight: each row counts that many times. This allows
a fact-to-dimension join to be profiled from one row per key, without joining the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, NumericType

from tallymap.functions.columns import quoted
from tallymap.operators.skew import disable_broadcast
from tallymap.storage import materialize


def describe(
    rows: DataFrame, columns: Sequence[str] | None = None, weight: str | None = None
) -> DataFrame:
    """Return one row per column: count, mean, sample standard deviation, and min/max as strings.

    Unlike ``DataFrame.describe``, the statistics are numeric and date columns are included.
    Non-numeric columns have a null mean and standard deviation. Requires one scan, or two with
    a weight, since the weighted means must be computed first.
    """

    def as_double(name: str) -> Column:
        is_numeric = isinstance(rows.schema[name].dataType, NumericType)
        return (col(quoted(name)) if is_numeric else lit(None)).cast("double")

    def weighted_count(name: str) -> Column:
        return zeroifnull(F.sum(when(isnotnull(quoted(name)), col(weight))))

    def weighted_mean(name: str) -> Column:
        return try_divide(F.sum(as_double(name) * col(weight)), weighted_count(name))

    columns = columns or _columns_except(rows, weight)
    summaries = []
    if weight:
        rows = rows.withColumn(
            "_means", rows.agg(array(*map(weighted_mean, columns))).scalar()
        )
    for i, name in enumerate(columns):
        value = col(quoted(name))
        numeric_value = as_double(name)
        if weight:
            n_values = weighted_count(name)
            mean = weighted_mean(name)
            sum_squared_deviations = F.sum(
                (numeric_value - col("_means")[i]) ** 2 * col(weight)
            )
            stddev = _sample_stddev(n_values, sum_squared_deviations)
        else:
            n_values = count(value)
            mean = avg(numeric_value)
            stddev = stddev_samp(numeric_value)
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                n_values.alias("n_values"),
                mean.alias("mean_value"),
                stddev.alias("stddev_value"),
                F.min(value).cast("string").alias("min_text"),
                F.max(value).cast("string").alias("max_text"),
            )
        )
    return _aggregate_to_rows(rows, summaries)


def merge_group_statistics(group_stats: DataFrame) -> DataFrame:
    """Merge per-group summaries into overall statistics for each ``column_name``.

    Each group has a count ``n``, ``mean``, population ``variance``, ``low`` and ``high``.
    Deviations are taken from the overall mean to preserve precision for large, similar values.
    """
    mean = expr("try_divide(sum(n * mean), sum(n)) AS centre")
    sum_squared_deviations = expr("sum(n * (variance + pow(mean - centre, 2)))")
    return (
        group_stats.join(
            broadcast(group_stats.groupBy("column_name").agg(mean)), "column_name"
        )
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_values"),
            F.max("centre").alias("mean_value"),
            _sample_stddev(F.sum("n"), sum_squared_deviations).alias("stddev_value"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
        )
    )


def null_counts(
    rows: DataFrame, columns: Sequence[str] | None = None, weight: str | None = None
) -> DataFrame:
    """Return ``n_rows`` and ``n_null`` per column in one scan. NaN does not count as null."""
    row_weight = col(weight) if weight else lit(1)
    summaries = [
        struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum(row_weight)).alias("n_rows"),
            zeroifnull(F.sum(when(isnull(quoted(name)), row_weight))).alias("n_null"),
        )
        for name in columns or _columns_except(rows, weight)
    ]
    return _aggregate_to_rows(rows, summaries)


def value_counts(
    rows: DataFrame, columns: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Aggregate by each of several columns in one scan; by default, count rows as ``n_rows``.

    Returns one row per ``column_name`` and ``category`` (the value as a string), including null.
    """
    as_strings = {
        name: col(quoted(name)).cast("string").alias("category") for name in columns
    }
    categories = (
        struct(lit(name).alias("column_name"), value)
        for name, value in as_strings.items()
    )
    return (
        rows.withColumn("_value", explode(array(*categories)))
        .groupBy("_value.column_name", "_value.category")
        .agg(*(aggregations or [count("*").alias("n_rows")]))
    )


def with_share(counts: DataFrame, amount: str, name: str) -> DataFrame:
    """Add each category's share of its column's total ``amount`` to :func:`value_counts` output."""
    counts = materialize(counts, "categories")
    totals_df = counts.groupBy("column_name").agg(F.sum(amount).alias(name))
    # Broadcast the totals (one row per column); free-text categories have unbounded cardinality.
    joined_df = counts.join(broadcast(totals_df), "column_name")
    return joined_df.withColumn(name, try_divide(amount, name))


def aggregate_by_key(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Return ``n_rows`` and the column's ``total``, ``mean`` and ``largest`` value per key."""
    return rows.groupBy(key).agg(
        count("*").alias("n_rows"),
        F.sum(column).alias("total"),
        avg(column).alias("mean"),
        F.max(column).alias("largest"),
    )


def join_fact_counts_to_dimension(
    facts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Count ``facts`` per key as ``n_rows`` and left join the dimension table."""
    counts_df = facts.groupBy(key).agg(count("*").alias("n_rows"))
    return counts_df.join(disable_broadcast(dimension), key, "left")


def find_unmatched_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return keys found in only one of two tables, with row counts ``n_left`` and ``n_right``."""
    all_keys_df = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    return (
        all_keys_df.groupBy(key)
        .agg(
            expr("count_if(is_left) AS n_left"),
            expr("count_if(NOT is_left) AS n_right"),
        )
        .filter("n_left = 0 OR n_right = 0")
    )


def histogram(
    rows: DataFrame, column: str, bins: int = 20, weight: str | None = None
) -> DataFrame:
    """Count rows per equal-width bin between a column's finite min and max, including empty bins.

    The maximum falls in the last bin, unless all values are equal, in which case they fall in the
    first. Integers are binned with exact arithmetic. A column with no values returns no rows.
    """
    is_integral = isinstance(rows.schema[column].dataType, IntegralType)
    values_df = rows.selectExpr(
        f"{'bigint' if is_integral else 'double'}({quoted(column)}) AS value",
        f"bigint({quoted(weight) if weight else 1}) AS n_rows",
    ).filter("abs(double(value)) < double('inf')")
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    span = 0 if low is None else high - low

    offsets_df = values_df.withColumns(
        {"above": (col("value") - low) * bins, "span": lit(span or 1)}
    )
    bin_index = "above div span" if is_integral else "floor(above / span)"
    binned_df = offsets_df.selectExpr(
        f"least({bin_index}, {bins - 1}) AS bin_no", "n_rows"
    )
    empty_bins_df = rows.sparkSession.range(0, 0 if low is None else bins, 1, 1).select(
        "id", lit(0)
    )
    return (
        binned_df.union(empty_bins_df)
        .groupBy("bin_no")
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(
            lit(column).alias("column_name"),
            col("bin_no").cast("int"),
            (col("bin_no") * span / bins + low).alias("bin_start"),
            "n_rows",
        )
    )


def _sample_stddev(n: Column, sum_squared_deviations: Column) -> Column:
    return when(n > 1, sqrt(sum_squared_deviations / (n - 1)))


def _columns_except(rows: DataFrame, name: str | None) -> list[str]:
    return [column for column in rows.columns if column != name]


def _aggregate_to_rows(rows: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    return rows.agg(array(*summaries).alias("summaries")).select(inline("summaries"))
