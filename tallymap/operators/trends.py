"""Classify videos by the trend and volume of their daily views.

``counts`` is always a DataFrame of ``video_id``, ``view_date`` and ``view_count``. Duplicate rows
are included, while null counts and missing days are ignored rather than treated as zero.

A video's trend ratio is its mean views at the start of the period divided by those at the end,
so a small ratio means growth. A video is popular if its mean exceeds the median of all rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    row_number,
    try_divide,
    when,
)

from tallymap.operators.quantiles import lower_median
from tallymap.session import run_concurrently

# Numeric rating and display label for each bucket.
HOT, STABLE, OTHER = 3, 2, 1
BUCKET_NAMES = {HOT: "Hot", STABLE: "Stable and popular", OTHER: "Everything else"}


@dataclass(frozen=True)
class TrendRule:
    """Length of the start and end windows, and the trend ratio thresholds for the buckets."""

    window_days: int = 3
    hot_below: float = 0.5
    stable_below: float = 1.25


class Period(NamedTuple):
    """An inclusive date range. Both bounds are ``None`` for a table with no dates."""

    first: date | None
    last: date | None

    def starts_with(self, days: int) -> str:
        """Return a SQL predicate matching rows in the first ``days`` days."""
        return f"datediff(view_date, {_date_literal(self.first)}) < {days}"

    def ends_with(self, days: int) -> str:
        """Return a SQL predicate matching rows in the last ``days`` days."""
        return f"datediff({_date_literal(self.last)}, view_date) < {days}"


def period_of(counts: DataFrame) -> Period:
    """Return the range from the earliest to the latest ``view_date``."""
    return Period(*counts.agg(F.min("view_date"), F.max("view_date")).first())


def get_period_and_median(counts: DataFrame) -> tuple[Period, int | None]:
    """Compute the global date range and median view count used to rate every video."""
    period, median = run_concurrently(
        counts.sparkSession,
        lambda: period_of(counts),
        lambda: lower_median(counts, "view_count"),
    )
    return period, median


def mean_views(within: str = "true", n_values: str | None = None) -> str:
    """Build a SQL aggregate for the mean views of rows matching ``within``, rounded half to even.

    For pre-aggregated rows, ``n_values`` names the column with the number of values in each sum.
    """
    views_sql = f"IF({within}, view_count, NULL)"
    count_sql = (
        f"sum(IF({within}, {n_values}, NULL))" if n_values else f"count({views_sql})"
    )
    return f"bigint(rint(try_divide(sum({views_sql}), {count_sql})))"


def window_means_sql(
    period_filter: str, start_filter: str, end_filter: str, n_values: str | None = None
) -> str:
    """Build aliased SQL aggregates for the mean views of a period and its start and end windows."""
    filters = {
        "count_mean": period_filter,
        "count_start": start_filter,
        "count_end": end_filter,
    }
    return ", ".join(
        f"{mean_views(predicate, n_values)} AS {name}"
        for name, predicate in filters.items()
    )


def with_trend_ratio(means: DataFrame) -> DataFrame:
    """Add ``trend_ratio``, which is null if a window has no values or ``count_end`` is 0."""
    return means.withColumn("trend_ratio", try_divide("count_start", "count_end"))


def bucket_name(rating: Column) -> Column:
    """Map a rating to its bucket label, defaulting to the ``OTHER`` label."""
    return (
        when(rating == HOT, BUCKET_NAMES[HOT])
        .when(rating == STABLE, BUCKET_NAMES[STABLE])
        .otherwise(BUCKET_NAMES[OTHER])
    )


def indicators(
    counts: DataFrame,
    period: Period,
    *extra_aggs: Column,
    window_days: int = TrendRule.window_days,
    n_values: str | None = None,
) -> DataFrame:
    """Compute ``count_mean``, ``count_start``, ``count_end`` and ``trend_ratio`` per video.

    All videos share the windows of ``period``. The means and any ``extra_aggs`` use a single
    aggregation, so videos with many rows are partially aggregated before the shuffle.
    """
    window_filters = period.starts_with(window_days), period.ends_with(window_days)
    means = expr(f"struct({window_means_sql('true', *window_filters, n_values)})")
    videos = counts.groupBy("video_id").agg(*extra_aggs, means.alias("_means"))
    return with_trend_ratio(videos.select("*", "_means.*").drop("_means"))


def with_rating(
    videos: DataFrame, median: Column, rule: TrendRule = TrendRule()
) -> DataFrame:
    """Add ``rating`` based on the indicators. A null ratio, mean or median gives ``OTHER``."""
    is_popular = col("count_mean") > median
    ratio = col("trend_ratio")
    return videos.withColumn(
        "rating",
        when(is_popular & (ratio < rule.hot_below), HOT)
        .when(is_popular & (ratio < rule.stable_below), STABLE)
        .otherwise(OTHER),
    )


def buckets(
    counts: DataFrame, *extra_aggs: Column, rule: TrendRule = TrendRule()
) -> DataFrame:
    """Return one row per video with its indicators, ``median_views``, ``rating`` and ``bucket``.

    The result also includes ``n_rows``, ``total_views``, the unrounded ``mean_views``,
    ``last_date`` and any ``extra_aggs``. Spark prunes the columns the caller does not use.
    """
    period, median = get_period_and_median(counts)
    videos = indicators(
        counts,
        period,
        count("*").alias("n_rows"),
        F.sum("view_count").alias("total_views"),
        avg("view_count").alias("mean_views"),
        F.max("view_date").alias("last_date"),
        *extra_aggs,
        window_days=rule.window_days,
    ).withColumn("median_views", lit(median).cast(counts.schema["view_count"].dataType))
    rated = with_rating(videos, col("median_views"), rule)
    return rated.withColumn("bucket", bucket_name(col("rating")))


def daily_series(counts: DataFrame, *video_columns: str) -> DataFrame:
    """Return each video's daily ``mean_views`` time series, with dates numbered in ``day_no``."""
    group_keys = ["video_id", "view_date", *video_columns]
    dated_counts = counts.filter("view_date IS NOT NULL")
    daily_means = dated_counts.groupBy(*group_keys).agg(
        avg("view_count").alias("mean_views")
    )
    day_no = row_number().over(Window.partitionBy("video_id").orderBy("view_date"))
    return daily_means.select(*group_keys, day_no.alias("day_no"), "mean_views")


def _date_literal(day: date | None) -> str:
    return f"DATE '{day}'" if day else "date(NULL)"
