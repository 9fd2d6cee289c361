"""Video ranking and hot-video classification jobs based on daily view counts and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, unix_date

from tallymap.functions import splits
from tallymap.jobs.output import JobOutput
from tallymap.operators import audience, catalogue, trends
from tallymap.operators.learning import metrics
from tallymap.operators.learning.logistic import fit_logistic, has_both_labels
from tallymap.session import run_concurrently
from tallymap.sources import csv
from tallymap.sources.deliveries import load_counts, load_features
from tallymap.storage import materialize, drop_scratch_tables


def recommend_videos(
    spark: SparkSession,
    count_files: csv.Paths,
    feature_files: csv.Paths,
    output_folder: str | None = None,
    rule: trends.TrendRule = trends.TrendRule(),
    seed: int = splits.SEED,
) -> JobOutput:
    """Profile the inputs, rate the videos by trend, factorise those ratings and rank the catalogue.

    Writes the ``buckets``, ``master``, ``test_predictions``, ``residuals`` and ``ranking`` tables
    and saves the latent factors as ``model``. The reports cover both inputs, the buckets, the hot
    videos, the test predictions and the test error.
    """
    output = JobOutput(spark, "video-recommendations", output_folder)

    def load_and_split_counts() -> DataFrame:
        loaded_counts = materialize(load_counts(spark, count_files), "loaded-counts")
        flagged_counts = materialize(
            audience.with_test_flag(loaded_counts, seed), "counts"
        )
        drop_scratch_tables(loaded_counts)
        return flagged_counts

    counts, features = run_concurrently(
        spark,
        load_and_split_counts,
        lambda: materialize(load_features(spark, feature_files), "features"),
    )
    video_summary = catalogue.build_video_summary(
        counts, features, *audience.split_sizes(), rule=rule
    )
    videos = output.add_table("buckets", video_summary)
    run_concurrently(
        spark,
        lambda: _predict_and_rank(output, counts, videos),
        lambda: output.add_table(
            "master", catalogue.build_master_table(counts, videos)
        ),
        lambda: _report_profiles(output, counts.drop("is_test"), features, videos),
    )
    return output


def classify_hot_videos(
    spark: SparkSession,
    counts: csv.Paths | DataFrame,
    features: csv.Paths | DataFrame,
    output_folder: str | None = None,
    rule: trends.TrendRule = trends.TrendRule(),
    seed: int = splits.SEED,
) -> JobOutput:
    """Train a hot-video classifier on features and score videos, including those with no views.

    Inputs are DataFrames or CSV files. The ``scores`` table has one row per video with complete
    features: ``label`` (null without views), ``is_test`` (the 30% holdout) and ``probability``
    (null unless the training set has both labels). The report is ``test_roc_area``.
    """
    output = JobOutput(spark, "hot-videos", output_folder)
    if not isinstance(counts, DataFrame):
        counts = materialize(load_counts(spark, counts), "counts")
    if not isinstance(features, DataFrame):
        features = load_features(spark, features)

    label = (col("rating") == trends.HOT).cast("int").alias("label")
    videos = materialize(
        features.dropna()
        .join(
            trends.buckets(counts, rule=rule).select("video_id", label),
            "video_id",
            "left",
        )
        .withColumn(
            "is_test", isnotnull("label") & splits.is_test(["video_id"], seed=seed)
        )
        .withColumn("video_upload_date", unix_date("video_upload_date")),
        "labelled-videos",
    )
    train_df = videos.filter("label IS NOT NULL AND NOT is_test")
    scored_videos = videos.withColumn("probability", lit(None).cast("double"))
    if has_both_labels(train_df):
        model = fit_logistic(train_df, catalogue.FEATURE_COLUMNS, drop_last=False)
        model.save(spark, f"{output.folder}/model")
        scored_videos = model.score(videos)
    columns = ["video_id", "label", "is_test", "probability"]
    scores = output.add_table("scores", scored_videos.select(columns))
    test_scores = scores.filter("is_test").withColumnRenamed("probability", "score")
    output.add_reports(
        test_roc_area=metrics.roc_areas(test_scores, "is_test").drop("is_test")
    )
    return output


def _predict_and_rank(output: JobOutput, counts: DataFrame, videos: DataFrame) -> None:
    predictions = audience.with_prediction(
        videos, audience.fit(videos, f"{output.folder}/model")
    )
    scored_counts = audience.join_predictions(counts, predictions)
    run_concurrently(
        videos.sparkSession,
        lambda: output.add_table(
            "ranking", catalogue.rank_videos(audience.scores(predictions))
        ),
        lambda: _report_test_rows(output, scored_counts),
        lambda: output.add_reports(
            prediction_profile=audience.prediction_profile(scored_counts)
        ),
    )


def _report_test_rows(output: JobOutput, scored_counts: DataFrame) -> None:
    test_df = scored_counts.filter("is_test AND prediction IS NOT NULL")
    test_df = output.add_table("test_predictions", test_df)
    residuals = test_df.selectExpr(
        "video_id", "view_date", "abs(prediction - rating) AS residual"
    )
    residuals = output.add_table("residuals", residuals)
    output.add_reports(
        test_error=residuals.agg(*metrics.error_summary(col("residual")))
    )


def _report_profiles(
    output: JobOutput, counts: DataFrame, features: DataFrame, videos: DataFrame
) -> None:
    output.add_reports(
        column_statistics=catalogue.column_statistics(counts, features),
        null_counts=catalogue.null_audit(counts, features),
        bucket_sizes=catalogue.bucket_sizes(videos),
        hot_video_statistics=catalogue.bucket_statistics(videos),
        hot_video_mix=catalogue.bucket_composition(videos),
        bucket_ages=catalogue.age_distribution(videos),
    )
