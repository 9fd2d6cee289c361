"""Data profiling and completeness queries for daily view counts and video features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc_nulls_last,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    sort_array,
    stddev_samp,
    unix_date,
)

from tallymap.operators import catalogue, profiling, trends
from tallymap.operators.quantiles import exact_quantiles
from tallymap.session import run_concurrently, create_small_dataframe
from tallymap.sources.tables import read_table
from tallymap.storage import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
DAILY_PERCENTILES = (50, 90, 99)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def video_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column count, mean, stddev, min and max for counts, features and their join."""
    return catalogue.column_statistics(*_read_counts_and_features(spark, data_dir))


def video_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column row and null counts for counts, features and their join."""
    return catalogue.null_audit(*_read_counts_and_features(spark, data_dir))


def video_total_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the total, mean and maximum daily views for each video."""
    counts = read_table(spark, data_dir, "video_counts")
    return profiling.aggregate_by_key(
        counts, "video_id", "view_count"
    ).withColumnsRenamed(
        {"total": "total_views", "mean": "mean_views", "largest": "max_views"}
    )


def video_totals_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the video count, statistics of per-video totals and the date range."""
    video_totals = (
        read_table(spark, data_dir, "video_counts")
        .groupBy("video_id")
        .agg(
            F.sum("view_count").alias("total"),
            F.min("view_date").alias("first_date"),
            F.max("view_date").alias("last_date"),
        )
    )
    return video_totals.agg(
        count("*").alias("n_videos"),
        count("total").alias("n_totals"),
        avg("total").alias("mean_total"),
        stddev_samp("total").alias("stddev_total"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and videos per day to detect incomplete days, ranked latest first, nulls last."""
    daily_counts = (
        read_table(spark, data_dir, "video_counts")
        .groupBy("view_date")
        .agg(count("*").alias("n_rows"), count_distinct("video_id").alias("n_videos"))
    )
    # The unpartitioned window is safe because there is only one row per day.
    date_rank = row_number().over(Window.orderBy(desc_nulls_last("view_date")))
    return daily_counts.select(date_rank.alias("place"), "*")


def feature_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos per upload date, per language and per quality."""
    return profiling.value_counts(
        read_table(spark, data_dir, "video_features"),
        ["video_upload_date", "video_language", "video_quality"],
        count("*").alias("n_videos"),
    )


def counts_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join daily counts to video features, leaving features null for unmatched videos."""
    return catalogue.join_video_attributes(*_read_counts_and_features(spark, data_dir))


def feature_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos that appear in only one of the counts and features tables."""
    return profiling.find_unmatched_keys(
        *_read_counts_and_features(spark, data_dir), "video_id"
    ).selectExpr(
        "video_id",
        "IF(n_left = 0, 'video_counts', 'video_features') AS missing_from",
        "n_left AS n_count_rows",
    )


def video_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's missing days, longest gap and extra rows over the table's date range."""
    dated_counts = read_table(spark, data_dir, "video_counts").filter(
        "view_date IS NOT NULL"
    )
    period = trends.period_of(dated_counts)
    period_days = (period.last - period.first).days + 1 if period.first else 0
    # The collect_set size is bounded by the date range, regardless of a video's row count.
    videos = dated_counts.groupBy("video_id").agg(
        F.min("view_date").alias("first_date"),
        F.max("view_date").alias("last_date"),
        count("*").alias("n_rows"),
        sort_array(collect_set(datediff("view_date", lit(period.first)))).alias("days"),
    )
    gaps_expr = f"zip_with(array(-1) || days, days || array({period_days}), (day, next) -> next - day - 1)"
    return videos.selectExpr(
        "video_id",
        "first_date",
        "last_date",
        "size(days) AS n_days",
        f"{period_days} - size(days) AS missing_days",
        f"array_max({gaps_expr}) AS longest_gap",
        "n_rows - size(days) AS extra_rows",
    )


def video_days_to_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from each video's upload to its earliest peak date and its last-seen date."""
    counts, features = _read_counts_and_features(spark, data_dir)
    # Pack the view count into the high 32 bits and the inverted date into the low 32 bits, so
    # max() finds the earliest peak. Unlike a struct, a bigint avoids a sort-based aggregation.
    max_int = 2**31 - 1
    packed_expr = (
        f"shiftleft(bigint(view_count), 32) + ({max_int}L - unix_date(view_date))"
    )
    videos = counts.groupBy("video_id").agg(
        expr(f"max({packed_expr}) AS peak"),
        F.max("view_date").alias("last_date"),
    )
    return videos.join(features, "video_id", "left").selectExpr(
        "video_id",
        "int(shiftright(peak, 32)) AS peak_views",
        f"date_from_unix_date(int({max_int} - (peak & {2**32 - 1}))) AS peak_date",
        "last_date",
        "datediff(peak_date, video_upload_date) AS days_to_peak",
        "datediff(last_date, video_upload_date) AS days_to_last_seen",
    )


def video_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bin histograms of daily views and video length, both over the daily rows."""
    counts, features = _read_counts_and_features(spark, data_dir)
    length_counts = (
        profiling.join_fact_counts_to_dimension(counts, features, "video_id")
        .groupBy("video_length")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    views_histogram, length_histogram = run_concurrently(
        spark,
        lambda: profiling.histogram(counts, "view_count"),
        lambda: profiling.histogram(
            materialize(length_counts, "lengths"), "video_length", weight="n_rows"
        ),
    )
    return views_histogram.union(length_histogram)


def view_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and six other quantiles of all daily view counts."""
    quantiles = exact_quantiles(
        read_table(spark, data_dir, "video_counts"), "view_count", PERCENTILES
    )
    rows = [
        (pct, value, quantiles.n_values)
        for pct, value in zip(PERCENTILES, quantiles.values)
    ]
    return create_small_dataframe(
        spark, rows, "pct int, quantile_value int, n_values bigint"
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of views per day using mergeable sketches."""
    fractions = [pct / 100 for pct in DAILY_PERCENTILES]
    daily_quantiles = (
        read_table(spark, data_dir, "video_counts")
        .filter("view_date IS NOT NULL AND view_count IS NOT NULL")
        .groupBy("view_date")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("view_count", fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_map = map_from_arrays(lit(list(DAILY_PERCENTILES)), "quantiles")
    return daily_quantiles.select(
        "*", explode(quantile_map).alias("pct", "quantile_value")
    ).select("view_date", "pct", "n_values", "quantile_value")


def approx_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, rolling three-day and cumulative counts of distinct videos watched.

    A single scan builds one HyperLogLog sketch per day. Longer windows merge those sketches.
    """
    sketch = hll_sketch_agg("video_id", SKETCH_BITS)
    daily_sketches = (
        read_table(spark, data_dir, "video_counts")
        .filter("view_date IS NOT NULL AND view_count > 0")
        .groupBy("view_date")
        .agg(count("*").alias("n_rows"), sketch.alias("videos"))
    )
    # The unpartitioned window is safe because there is only one row per day.
    date_window = Window.orderBy(unix_date("view_date"))
    merged = hll_union_agg("videos")
    return daily_sketches.select(
        "view_date",
        "n_rows",
        hll_sketch_estimate("videos").alias("videos_day"),
        hll_sketch_estimate(merged.over(date_window.rangeBetween(-2, 0))).alias(
            "videos_three_days"
        ),
        hll_sketch_estimate(merged.over(date_window)).alias("videos_to_date"),
    )


def _read_counts_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    counts = read_table(spark, data_dir, "video_counts")
    return counts, read_table(spark, data_dir, "video_features")
