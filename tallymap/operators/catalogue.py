"""Reports that combine the daily view counts with the catalogue of video features.

``videos`` is always the result of :func:`build_video_summary`. Reports that weight a video by its
daily row count use ``n_rows``, so only :func:`join_video_attributes` shuffles all the daily rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    var_pop,
)

from tallymap.functions.splits import with_duplicate_index
from tallymap.operators import profiling, trends
from tallymap.operators.ordering import with_global_row_number, running_totals
from tallymap.operators.skew import lookup_join, disable_broadcast, salted_join
from tallymap.session import create_small_dataframe
from tallymap.storage import materialize

FEATURE_COLUMNS = (
    "video_length",
    "video_language",
    "video_upload_date",
    "video_quality",
)

# All views are attributed to one synthetic user that represents the whole audience.
AUDIENCE_USER_ID = 1


def build_video_summary(
    counts: DataFrame,
    features: DataFrame,
    *extra_aggs: Column,
    rule: trends.TrendRule = trends.TrendRule(),
) -> DataFrame:
    """Summarise each video in ``counts``: trend bucket, any features, and age when last seen."""
    video_trends = trends.buckets(
        counts,
        count("view_count").alias("n_values"),
        var_pop("view_count").alias("view_variance"),
        F.min("view_count").alias("min_views"),
        F.max("view_count").alias("max_views"),
        *extra_aggs,
        rule=rule,
    )
    return video_trends.join(
        disable_broadcast(features), "video_id", "left"
    ).withColumn("days_to_last_seen", datediff("last_date", "video_upload_date"))


def join_video_attributes(counts: DataFrame, video_attributes: DataFrame) -> DataFrame:
    """Left-join video attributes to the daily rows and add the constant ``user_id``."""
    daily_rows = counts.drop("received_at").withColumn("user_id", lit(AUDIENCE_USER_ID))
    salt_cols = ["view_date", "view_count"]
    return salted_join(
        daily_rows,
        video_attributes,
        ["video_id"],
        "left",
        spread_by=salt_cols,
        hashed=True,
    )


def build_master_table(counts: DataFrame, videos: DataFrame) -> DataFrame:
    """Enrich the daily rows with their video's features, rating and age when last seen."""
    return join_video_attributes(
        counts,
        videos.select("video_id", *FEATURE_COLUMNS, "rating", "days_to_last_seen"),
    )


def column_statistics(counts: DataFrame, features: DataFrame) -> DataFrame:
    """Compute column statistics for the counts, the features and their join."""
    measures = ["view_count", "view_date"]
    return _profile_relations(
        profiling.describe, counts, measures, features, FEATURE_COLUMNS
    )


def null_audit(counts: DataFrame, features: DataFrame) -> DataFrame:
    """Count nulls per column before and after joining features; new nulls mean unmatched videos."""
    return _profile_relations(
        profiling.null_counts, counts, counts.columns, features, features.columns
    )


def bucket_sizes(videos: DataFrame) -> DataFrame:
    """Count videos, daily rows and views in each of the three buckets, including empty ones."""
    sizes = videos.selectExpr("rating", "1 AS n_videos", "n_rows", "total_views")
    ratings = [[rating] for rating in trends.BUCKET_NAMES]
    all_buckets = create_small_dataframe(videos.sparkSession, ratings, "rating int")
    return (
        sizes.union(all_buckets.selectExpr("rating", "0", "0", "0"))
        .groupBy("rating")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_videos", "n_rows", "total_views"))
        )
    )


def bucket_statistics(videos: DataFrame, rating: int = trends.HOT) -> DataFrame:
    """Compute view count, length and age statistics over the daily rows of one bucket."""

    def build_stats(
        name: str, n: str, mean: str, variance: str, low: str, high: str
    ) -> Column:
        return expr(
            f"""struct('{name}' AS column_name, {n} AS n, double({mean}) AS mean,
            {variance} AS variance, bigint({low}) AS low, bigint({high}) AS high)"""
        )

    def build_constant_stats(name: str) -> Column:
        return build_stats(name, f"nvl2({name}, n_rows, 0)", name, "0D", name, name)

    column_stats = array(
        build_stats(
            "view_count",
            "n_values",
            "mean_views",
            "view_variance",
            "min_views",
            "max_views",
        ),
        build_constant_stats("video_length"),
        build_constant_stats("days_to_last_seen"),
    )
    # A null placeholder row keeps all three columns in the report when the bucket is empty.
    placeholder = create_small_dataframe(videos.sparkSession, [[0]], "n_values bigint")
    bucket = videos.filter(col("rating") == rating).unionByName(
        placeholder, allowMissingColumns=True
    )
    return profiling.merge_group_statistics(bucket.select(inline(column_stats)))


def bucket_composition(videos: DataFrame, rating: int = trends.HOT) -> DataFrame:
    """Compute row count, video count and row share for each language and quality in one bucket."""
    value_counts = profiling.value_counts(
        videos.filter(col("rating") == rating),
        ["video_language", "video_quality"],
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_videos"),
    )
    return profiling.with_share(value_counts, "n_rows", "row_share")


def age_distribution(videos: DataFrame) -> DataFrame:
    """Count videos and daily rows by bucket and age when last seen, numbered in that order."""
    age_counts = videos.groupBy("rating", "days_to_last_seen").agg(
        count("*").alias("n_videos"), F.sum("n_rows").alias("n_rows")
    )
    # An unpartitioned window is safe here: there are at most three rows per age in days.
    row_number = F.row_number().over(Window.orderBy("rating", "days_to_last_seen"))
    return age_counts.select(row_number.alias("place"), "*")


def video_time_series(
    counts: DataFrame, features: DataFrame, selected_videos: DataFrame
) -> DataFrame:
    """Return the daily rows and features for each ``video_id`` in ``selected_videos``.

    ``row_no`` numbers a video's rows by date, arrival time and count, nulls first. Videos with
    many rows are split into ranges and numbered in parallel.
    """
    video_ids = materialize(
        selected_videos.select("video_id").distinct(), "named-videos"
    )
    sort_cols = ["view_date", "received_at", "view_count"]
    rows = with_duplicate_index(
        lookup_join(counts, video_ids, ["video_id"], "left_semi", spread_by=sort_cols)
    )
    numbered = running_totals(
        rows.withColumn("rows", lit(1)),
        ["video_id"],
        struct(*sort_cols, "copy_no"),
        ["rows"],
    ).selectExpr(
        "video_id", "rows_so_far AS row_no", "view_date", "view_count", "received_at"
    )
    return salted_join(numbered, features, ["video_id"], "left", spread_by=["row_no"])


def rank_videos(scored: DataFrame) -> DataFrame:
    """Drop videos with nulls and rank the rest from 1 by descending ``mean_prediction``."""
    return with_global_row_number(
        scored.dropna(), [desc("mean_prediction"), "video_id"]
    )


def _profile_relations(
    profile_fn: Callable[..., DataFrame],
    counts: DataFrame,
    count_columns: Sequence[str],
    features: DataFrame,
    feature_columns: Sequence[str],
) -> DataFrame:
    def with_relation_names(report: DataFrame, *relations: str) -> DataFrame:
        return report.select(explode(lit(list(relations))).alias("relation_name"), "*")

    # A left join to unique keys preserves the daily rows, so "joined" reuses the "counts" profile.
    weighted_features = profiling.join_fact_counts_to_dimension(
        counts, features, "video_id"
    )
    return (
        with_relation_names(profile_fn(counts, count_columns), "counts", "joined")
        .union(with_relation_names(profile_fn(features, feature_columns), "features"))
        .union(
            with_relation_names(
                profile_fn(weighted_features, FEATURE_COLUMNS, weight="n_rows"),
                "joined",
            )
        )
    )
