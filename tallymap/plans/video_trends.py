"""Queries that classify videos into trend buckets and profile those buckets."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    struct,
    when,
)

from tallymap.functions.columns import utc_day
from tallymap.jobs.videos import classify_hot_videos
from tallymap.operators import catalogue, trends
from tallymap.operators.ordering import top_k_per_group
from tallymap.operators.quantiles import lower_median_by
from tallymap.operators.skew import salted_join
from tallymap.operators.trend_history import (
    Periods,
    DailyAggregates,
    compute_rolling_buckets,
)
from tallymap.plans.video_profile import QUANTILE_ACCURACY
from tallymap.session import run_concurrently, create_small_dataframe
from tallymap.sources.tables import read_table
from tallymap.storage import materialize

PERIOD_DAYS = 15
CURVES_PER_BUCKET = 10
HOT_VIDEOS_PER_LANGUAGE = 20

# Videos included in the time series report by default, even without a recent rating.
WATCH_LIST = (1483,)

# Parameter grid for the threshold sweep.
SWEPT_WINDOW_DAYS = (1, 3, 7)
SWEPT_HOT_BELOW = (0.25, 0.5, 0.75)
SWEPT_STABLE_BELOW = (1.0, 1.25, 1.5)


def trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's mean views (overall, first and last three days) and start/end ratio."""
    counts = read_table(spark, data_dir, "video_counts")
    return trends.indicators(counts, trends.period_of(counts))


def trend_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each video as hot, stable and popular, or neither, and include the metrics used."""
    return trends.buckets(read_table(spark, data_dir, "video_counts")).select(
        "video_id", "count_mean", "trend_ratio", "median_views", "rating", "bucket"
    )


def approx_trend_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign trend buckets using an approximate median, which always needs only one extra scan."""
    counts = read_table(spark, data_dir, "video_counts")
    approx_median = percentile_approx("view_count", 0.5, QUANTILE_ACCURACY)
    first_date, last_date, median = counts.agg(
        F.min("view_date"), F.max("view_date"), approx_median
    ).first()
    videos = trends.indicators(counts, trends.Period(first_date, last_date)).select(
        "video_id",
        "count_mean",
        "trend_ratio",
        lit(median).cast("int").alias("median_views"),
    )
    return trends.with_rating(videos, col("median_views"))


def bucket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of videos, daily rows and views in each bucket."""
    return catalogue.bucket_sizes(
        trends.buckets(read_table(spark, data_dir, "video_counts"))
    )


def video_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each daily row with its video's features, rating and age when last seen."""
    counts = read_table(spark, data_dir, "video_counts")
    return catalogue.build_master_table(
        counts, _read_videos_with_features(spark, data_dir)
    )


def hot_video_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view, length and age statistics for hot videos, weighted by each video's row count."""
    return catalogue.bucket_statistics(_read_videos_with_features(spark, data_dir))


def hot_language_quality_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of language and video quality among hot videos."""
    return catalogue.bucket_composition(_read_videos_with_features(spark, data_dir))


def bucket_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ordered frequency table of video age when last seen, per bucket."""
    return catalogue.age_distribution(_read_videos_with_features(spark, data_dir))


def top_hot_videos_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hot videos per language, ranked by views at the end of the period."""
    videos = _read_videos_with_features(spark, data_dir)
    hot_videos = videos.filter(f"rating = {trends.HOT} AND video_language IS NOT NULL")
    return top_k_per_group(
        hot_videos,
        ["video_language"],
        [desc("count_end"), "video_id"],
        HOT_VIDEOS_PER_LANGUAGE,
    ).select("video_language", "place", "video_id", "count_end", "trend_ratio")


def bucket_check_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily time series of each bucket's ten most viewed videos, to spot-check ratings."""
    counts = read_table(spark, data_dir, "video_counts")
    top_videos = top_k_per_group(
        trends.buckets(counts),
        ["rating"],
        [desc("count_mean"), "video_id"],
        CURVES_PER_BUCKET,
    ).select("video_id", "rating")
    # Safe to broadcast: at most ten videos from each of the three buckets.
    return trends.daily_series(counts.join(broadcast(top_videos), "video_id"), "rating")


def named_video_curves(
    spark: SparkSession, data_dir: str, video_ids: Iterable[int] = WATCH_LIST
) -> DataFrame:
    """Return ordered daily rows for ``video_ids`` and videos rated on the latest rating date."""
    ratings = read_table(spark, data_dir, "video_ratings")
    rating_day = utc_day("rated_at")
    latest_rated_ids = ratings.filter(
        rating_day == ratings.agg(F.max(rating_day)).scalar()
    ).select("video_id")
    requested_ids = create_small_dataframe(
        spark, [[video_id] for video_id in video_ids], "video_id bigint"
    )
    counts, features = (
        read_table(spark, data_dir, f"video_{t}") for t in ("counts", "features")
    )
    return catalogue.video_time_series(
        counts, features, requested_ids.union(latest_rated_ids)
    )


def hot_video_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of being hot from features alone, skipping incomplete records."""
    counts, features = (
        read_table(spark, data_dir, f"video_{t}") for t in ("counts", "features")
    )
    return classify_hot_videos(spark, counts, features).tables["scores"]


def trend_bucket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's rating as of each past date, using a trailing 15-day window."""
    counts = read_table(spark, data_dir, "video_counts")
    daily_aggs = DailyAggregates.of(counts)
    first_date, last_date = trends.period_of(daily_aggs.frequencies)
    n_periods = (last_date - first_date).days + 2 - PERIOD_DAYS if first_date else 0
    return compute_rolling_buckets(
        counts, Periods(last_date, n_periods, PERIOD_DAYS), tally=daily_aggs
    ).select("as_of_date", "video_id", "rating", "trend_ratio")


def bucket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos per rating transition between the last two 15-day periods (0 means no rows)."""
    counts = read_table(spark, data_dir, "video_counts")
    last_date = trends.period_of(counts).last
    ratings = compute_rolling_buckets(
        counts, Periods(last_date, 2, PERIOD_DAYS, step_days=PERIOD_DAYS)
    )
    is_latest = col("as_of_date") == lit(last_date)
    transitions = ratings.groupBy("video_id").agg(
        F.max(when(is_latest, 0).otherwise(col("rating"))).alias("old_rating"),
        F.max(when(is_latest, col("rating")).otherwise(0)).alias("new_rating"),
    )
    return transitions.groupBy("old_rating", "new_rating").agg(
        count("*").alias("n_videos")
    )


def trend_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bucket sizes for 27 window length and threshold combinations in one aggregation."""
    counts = read_table(spark, data_dir, "video_counts")
    period, median = trends.get_period_and_median(counts)

    def build_trend_ratio(days: int) -> Column:
        start_mean, end_mean = map(
            trends.mean_views, (period.starts_with(days), period.ends_with(days))
        )
        return expr(f"try_divide({start_mean}, {end_mean}) AS ratio_{days}")

    is_popular = expr(trends.mean_views()) > lit(median)
    ratios = map(build_trend_ratio, SWEPT_WINDOW_DAYS)
    videos = counts.groupBy("video_id").agg(is_popular.alias("popular"), *ratios)
    sweep_exprs = [
        f"""named_struct(
            'window_days', {days}, 'hot_below', {hot_below}D, 'stable_below', {stable_below}D,
            'n_hot', count_if(popular AND ratio_{days} < {hot_below}D),
            'n_hot_or_stable', count_if(popular AND ratio_{days} < {stable_below}D))"""
        for days, hot_below, stable_below in product(
            SWEPT_WINDOW_DAYS, SWEPT_HOT_BELOW, SWEPT_STABLE_BELOW
        )
    ]
    return (
        videos.selectExpr(
            "count(*) AS n_videos", f"array({', '.join(sweep_exprs)}) AS settings"
        )
        .selectExpr("n_videos", "inline(settings)")
        .selectExpr(
            "window_days",
            "hot_below",
            "stable_below",
            "n_hot",
            "n_hot_or_stable - n_hot AS n_stable",
            "n_videos - n_hot_or_stable AS n_other",
        )
    )


def trend_buckets_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each video using its language's median views as the popularity threshold."""
    counts = read_table(spark, data_dir, "video_counts")
    languages = read_table(spark, data_dir, "video_features").select(
        "video_id", "video_language"
    )
    # Wrap the language in a struct to make the join key null-safe.
    language_key = struct("video_language").alias("language_key")

    def compute_indicators() -> DataFrame:
        indicators = trends.indicators(counts, trends.period_of(counts))
        videos = indicators.join(languages, "video_id", "left")
        return materialize(videos.select(*indicators.columns, language_key), "videos")

    def compute_language_medians() -> DataFrame:
        counts_with_language = catalogue.join_video_attributes(counts, languages)
        medians = lower_median_by(
            counts_with_language, ["video_language"], "view_count"
        )
        return medians.select(language_key, col("median").alias("language_median"))

    videos, medians = run_concurrently(
        spark, compute_indicators, compute_language_medians
    )
    videos = salted_join(
        videos, medians, ["language_key"], "left", spread_by=["video_id"]
    )
    return trends.with_rating(videos, col("language_median")).select(
        "video_id", "language_key.video_language", "language_median", "rating"
    )


def _read_videos_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.build_video_summary(
        read_table(spark, data_dir, "video_counts"),
        read_table(spark, data_dir, "video_features"),
    )
