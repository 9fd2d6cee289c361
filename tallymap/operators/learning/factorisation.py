"""Explicit-feedback matrix factorisation of users' ratings of videos.

``pair_ratings`` always has one row per ``user_id`` and ``video_id``, with its ``rating``. It is
scanned several times and should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr

from tallymap.functions import splits
from tallymap.operators.learning import metrics
from tallymap.operators.learning.least_squares import (
    AlsSetting,
    Iteration,
    Layout,
    laid_out,
    last_iteration,
    solve_vectors,
)
from tallymap.operators.skew import SaltingPlan, disable_broadcast, salted_join
from tallymap.session import MAX_CONCURRENT_ACTIONS, run_concurrently
from tallymap.storage import materialize, drop_scratch_tables, write_table

ENTITY_TYPES = ("user", "video")
PAIR_KEYS = ("user_id", "video_id")

_FACTORS_SCHEMA = "side string, entity_id bigint, n_pairs bigint, factors array<float>"


@dataclass(frozen=True)
class AlsModel:
    """A fitted model: a row of ``side``, ``entity_id``, ``n_pairs`` and ``factors`` per vector."""

    table: DataFrame
    rank: int

    def vectors(self, entity_type: str) -> DataFrame:
        """Return the ``user`` or ``video`` factors, keyed by ``user_id`` or ``video_id``."""
        return _select_entity_type(self.table, entity_type, "n_pairs", "factors")

    def save(self, path: str) -> AlsModel:
        """Write the model to a new table and return a model backed by that table."""
        return replace(self, table=write_table(self.table, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AlsModel:
        """Load a model written by :meth:`save`."""
        table = spark.read.schema(_FACTORS_SCHEMA).parquet(path)
        first_row = table.first()
        return cls(table, len(first_row.factors) if first_row else AlsSetting().rank)

    def predict(self, df: DataFrame, drop_cold: bool = False) -> DataFrame:
        """Add ``prediction``. Unknown users or videos get null, or are dropped if ``drop_cold``."""
        users, videos = (
            _select_entity_type(self.table, entity, f"factors AS _{entity}")
            for entity in ENTITY_TYPES
        )
        joined = join_users_and_videos(
            df, users, videos, "inner" if drop_cold else "left"
        )
        return joined.select(
            *df.columns, self.dot_product("_user", "_video").alias("prediction")
        )

    def dot_product(self, user_col: str, video_col: str) -> Column:
        """Return the dot product of two factor columns, or null if either is null."""
        terms = (
            f"double({user_col}[{i}]) * {video_col}[{i}]" for i in range(self.rank)
        )
        return expr(" + ".join(terms))

    def mean_predictions(self) -> DataFrame:
        """Return ``n_pairs`` and ``mean_prediction`` per video, using the mean user vector."""
        means = (f"coalesce(avg(factors[{i}]), 0)" for i in range(self.rank))
        mean_user = self.vectors("user").selectExpr(*means).first()
        dot = sum(col("factors")[i] * weight for i, weight in enumerate(mean_user))
        return self.vectors("video").select(
            "video_id", "n_pairs", dot.alias("mean_prediction")
        )


def average_ratings_by_pair(ratings: DataFrame) -> DataFrame:
    """Return the mean ``rating`` per user and video, ignoring rows with a null key or rating."""
    valid_ratings = ratings.dropna(subset=[*PAIR_KEYS, "rating"])
    return valid_ratings.groupBy(*PAIR_KEYS).agg(avg("rating").alias("rating"))


def fit_als(pair_ratings: DataFrame, params: AlsSetting = AlsSetting()) -> AlsModel:
    """Fit user and video factors by alternating least squares, solving for users last."""
    with laid_out(pair_ratings) as layout:
        return _model(last_iteration(layout, params), params.rank)


def join_users_and_videos(
    df: DataFrame, users: DataFrame, videos: DataFrame, how: str
) -> DataFrame:
    """Join ``df`` to a user table and a video table, salting skewed keys."""
    plan_tasks = (partial(SaltingPlan.measure, df, [key]) for key in PAIR_KEYS)
    user_plan, video_plan = run_concurrently(df.sparkSession, *plan_tasks)
    with_users = user_plan.join(df, users, how, ["video_id"], hashed=True)
    return video_plan.join(with_users, videos, how, ["user_id"], hashed=True)


def cross_validate(
    pair_ratings: DataFrame,
    param_grid: Sequence[AlsSetting],
    folds: int = splits.N_FOLDS,
) -> dict[AlsSetting, float | None]:
    """Return the mean validation RMSE per parameter set, or None if no rows can be scored.

    All parameter sets share the same random folds, and each fold's block layout is built once.
    """
    spark = pair_ratings.sparkSession
    fold = splits.fold(PAIR_KEYS, folds)

    def evaluate_params(
        layout: Layout, params: AlsSetting, validation_df: DataFrame
    ) -> float | None:
        fitted = last_iteration(layout, params)
        predictions = _model(fitted, params.rank).predict(validation_df, drop_cold=True)
        rmse = predictions.agg(metrics.rmse(expr("prediction - rating"))).first()[0]
        drop_scratch_tables(*fitted)
        return rmse

    def evaluate_fold(held_out: int) -> list[float | None]:
        validation_df = pair_ratings.filter(fold == held_out)
        with laid_out(pair_ratings.filter(fold != held_out), parallelism) as layout:
            trials = (
                partial(evaluate_params, layout, params, validation_df)
                for params in param_grid
            )
            return run_concurrently(spark, *trials)

    if not (parallelism := min(len(param_grid), MAX_CONCURRENT_ACTIONS)):
        return {}
    rmses_by_params = zip(
        *run_concurrently(spark, *(partial(evaluate_fold, i) for i in range(folds)))
    )
    valid_rmses = (
        [rmse for rmse in rmses if rmse is not None] for rmses in rmses_by_params
    )
    return {
        params: fmean(rmses) if rmses else None
        for params, rmses in zip(param_grid, valid_rmses)
    }


def fold_in_users(
    spark: SparkSession,
    path: str,
    pair_ratings: DataFrame,
    penalty: float = AlsSetting().penalty,
) -> DataFrame:
    """Solve the factors of users missing from the model at ``path`` and append them to it.

    Existing factors are unchanged, and a repeated call appends nothing. Returns every new user with
    ``n_pairs`` (their number of rated videos in the model) and ``factors`` (null if that is 0).
    """
    model = AlsModel.load(spark, path)
    users, videos = (
        disable_broadcast(model.vectors(entity)) for entity in ENTITY_TYPES
    )
    new_user_ratings = salted_join(
        pair_ratings, users, ["user_id"], "left_anti", spread_by=PAIR_KEYS
    )
    new_user_ratings = materialize(new_user_ratings, "new-users")
    joined = salted_join(new_user_ratings, videos, ["video_id"], spread_by=PAIR_KEYS)
    new_factors = materialize(
        solve_vectors(joined, "user_id", model.rank, penalty), "new-vectors"
    )
    new_rows = new_factors.selectExpr(
        "'user' AS side", "user_id AS entity_id", "n_pairs", "factors"
    )
    new_rows.write.mode("append").parquet(path)
    return (
        new_user_ratings.select("user_id")
        .distinct()
        .join(disable_broadcast(new_factors), "user_id", "left")
        .selectExpr("user_id", "coalesce(n_pairs, 0) AS n_pairs", "factors")
    )


def _model(fitted: Iteration, rank: int) -> AlsModel:
    users, videos = (
        factors.selectExpr(
            f"'{entity}' AS side", f"{entity}_id AS entity_id", "n_pairs", "factors"
        )
        for entity, factors in zip(ENTITY_TYPES, fitted)
    )
    return AlsModel(users.union(videos), rank)


def _select_entity_type(df: DataFrame, entity_type: str, *columns: str) -> DataFrame:
    return df.filter(f"side = '{entity_type}'").selectExpr(
        f"entity_id AS {entity_type}_id", *columns
    )
