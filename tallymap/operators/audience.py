"""Matrix factorisation that treats the audience as one user and video trends as ratings.

All daily rows of a video share its rating, so they are fitted as one user-video pair weighted by
row count. ``videos`` always has one row per video, with its ``rating`` and its training and test
row counts, ``n_train`` and ``n_test``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, expr, inline, rint, row_number, when

from tallymap.functions import splits
from tallymap.functions.columns import quoted
from tallymap.operators import trends
from tallymap.operators.catalogue import (
    AUDIENCE_USER_ID,
    FEATURE_COLUMNS,
    join_video_attributes,
)
from tallymap.operators.learning.factorisation import AlsModel, fit_als
from tallymap.operators.skew import (
    ROWS_PER_PART,
    SaltingPlan,
    disable_broadcast,
    choose_partition_count,
)
from tallymap.session import run_concurrently, create_small_dataframe

PROFILE_COLUMNS = (
    "view_count",
    "rating",
    "video_length",
    "days_to_last_seen",
    "prediction",
)

_ROWS_PER_TASK = 1_000_000


def with_test_flag(counts: DataFrame, seed: int = splits.SEED) -> DataFrame:
    """Flag a random 30% of the daily rows as ``is_test``, independently of file layout.

    The output is clustered by video, so per-video aggregations reduce to one row before the
    shuffle. Hot keys stay spread across partitions. ``counts`` is scanned several times and
    should be materialised.
    """
    salting_plan, n_partitions = run_concurrently(
        counts.sparkSession,
        lambda: SaltingPlan.measure(counts, ["video_id"], ROWS_PER_PART),
        lambda: choose_partition_count(counts, _ROWS_PER_TASK),
    )
    non_key_cols = (quoted(name) for name in counts.drop("video_id").columns)
    duplicate_index = row_number().over(
        Window.partitionBy("video_id", *non_key_cols).orderBy("video_id")
    )
    non_skewed_rows = salting_plan.other_rows(counts).repartition(
        n_partitions, "video_id"
    )
    indexed = non_skewed_rows.withColumn("copy_no", duplicate_index.cast("long"))
    if salting_plan.parts:
        indexed = indexed.union(
            splits.with_duplicate_index(salting_plan.hot_rows(counts))
        )
    return indexed.withColumn(
        "is_test", splits.is_test(indexed.columns, seed=seed)
    ).drop("copy_no")


def split_sizes() -> list[Column]:
    """Return aggregate expressions that count the training and test rows."""
    return [
        expr("count_if(NOT is_test) AS n_train"),
        expr("count_if(is_test) AS n_test"),
    ]


def fit(videos: DataFrame, model_path: str) -> AlsModel:
    """Fit an ALS model on the training ratings and save its factors to ``model_path``."""
    train_ratings = videos.filter("n_train > 0").selectExpr(
        f"{AUDIENCE_USER_ID}L AS user_id", "video_id", "rating", "n_train AS weight"
    )
    return fit_als(train_ratings).save(model_path)


def with_prediction(videos: DataFrame, model: AlsModel) -> DataFrame:
    """Add ``user_factors``, ``video_factors`` and their dot product as the test ``prediction``.

    The prediction is null for videos that have no test rows or were not seen in training.
    """
    user_factors = (
        model.vectors("user")
        .filter(col("user_id") == AUDIENCE_USER_ID)
        .select("factors")
    )
    video_factors = model.vectors("video").selectExpr(
        "video_id", "factors AS video_factors"
    )
    prediction = when(
        col("n_test") > 0, model.dot_product("user_factors", "video_factors")
    )
    with_user_factors = videos.withColumn("user_factors", user_factors.scalar())
    with_factors = with_user_factors.join(
        disable_broadcast(video_factors), "video_id", "left"
    )
    return with_factors.withColumn("prediction", prediction)


def scores(predictions: DataFrame) -> DataFrame:
    """Select each video's features, mean prediction, mean views and predicted bucket.

    Videos with a null in any of these columns are dropped.
    """
    # With a single user, all test rows of a video share one prediction, so it equals their mean.
    return predictions.select(
        "video_id",
        *FEATURE_COLUMNS,
        col("prediction").alias("mean_prediction"),
        "mean_views",
        trends.bucket_name(rint("prediction")).alias("bucket"),
    ).dropna()


def join_predictions(counts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join video attributes to the daily rows, setting ``prediction`` on test rows only."""
    video_attributes = predictions.select(
        "video_id", *FEATURE_COLUMNS, "rating", "days_to_last_seen", "prediction"
    )
    joined = join_video_attributes(counts, video_attributes)
    return joined.withColumn("prediction", expr("IF(is_test, prediction, NULL)"))


def prediction_profile(scored: DataFrame) -> DataFrame:
    """Compute summary statistics for rows with a prediction (``test``) and without (``rest``)."""
    rows = scored.selectExpr(
        "nvl2(prediction, 'test', 'rest') AS row_set",
        *(f"double({c}) AS {c}" for c in PROFILE_COLUMNS),
    )
    # Null placeholder rows keep empty groups in the report.
    placeholders = create_small_dataframe(
        scored.sparkSession, [["test"], ["rest"]], "row_set string"
    )
    summaries = (
        f"""struct('{name}' AS column_name, count({name}) AS n_values, avg({name}) AS mean_value,
        stddev_samp({name}) AS stddev_value, min({name}) AS min_value, max({name}) AS max_value)"""
        for name in PROFILE_COLUMNS
    )
    return (
        rows.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("row_set")
        .agg(array(*map(expr, summaries)).alias("summaries"))
        .select("row_set", inline("summaries"))
    )
