"""Validate ALS against its normal equations, holdout accuracy and brute-force search."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, spark_partition_id

from tallymap.functions import splits
from tallymap.operators import audience
from tallymap.operators.learning import factorisation
from tallymap.operators.learning.factorisation import AlsModel, fit_als
from tallymap.operators.learning.vector_cells import BoundingBalls, k_means, nearest
from tallymap.session import create_small_dataframe
from tallymap.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, run_sql, collect_tuples

PAIRS_SCHEMA = "user_id bigint, video_id bigint, rating double"
MEAN_PAIRS_SQL = """SELECT user_id, video_id, avg(rating) AS rating FROM video_ratings
    WHERE video_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL"""


def collect_factors(factors_df):
    vectors = {"user": {}, "video": {}}
    for entity_type, entity_id, _, factors in collect_tuples(factors_df):
        vectors[entity_type][entity_id] = np.array(factors)
    return vectors["user"], vectors["video"]


def assert_users_are_optimal(user_factors, video_factors, ratings):
    ratings_by_user = defaultdict(list)
    for user_id, video_id, rating in ratings:
        if video_id in video_factors:
            ratings_by_user[user_id].append((video_factors[video_id], rating))
    for user_id, vector in user_factors.items():
        assert vector == pytest.approx(
            brute_force.solve_ridge(*zip(*ratings_by_user[user_id])), abs=1e-3
        )


@pytest.fixture(scope="module")
def planted():
    """Sample half the entries of a rank-2 rating matrix, with IDs that collide if cut to 32 bits."""
    rng = np.random.default_rng(1)
    ratings = rng.uniform(0.5, 1.5, (40, 2)) @ rng.uniform(0.5, 1.5, (2, 30))
    observed = np.argwhere(rng.random(ratings.shape) < 0.5).tolist()
    return [
        (user << 40, -(video << 33), float(ratings[user, video]))
        for user, video in observed
    ]


@pytest.fixture(scope="module")
def sample_pairs(data_dir):
    return run_sql(MEAN_PAIRS_SQL, data_dir)


def test_als_fit_is_independent_of_partitioning(spark, planted):
    ratings_df = create_small_dataframe(spark, planted, PAIRS_SCHEMA)
    first, second = (
        collect_factors(fit_als(df).table)[0]
        for df in (ratings_df, ratings_df.repartition(3))
    )
    assert all(
        first[user_id] == pytest.approx(second[user_id], abs=1e-4) for user_id in first
    )


def test_fold_in_users_is_idempotent_and_preserves_existing_factors(
    spark, planted, tmp_path
):
    path = f"{tmp_path}/model"
    original_rows = collect_tuples(
        fit_als(create_small_dataframe(spark, planted, PAIRS_SCHEMA)).save(path).table
    )
    new_ratings = [
        (7, 0, 3.0),
        (7, -(1 << 33), 1.0),
        (7, 5, 2.0),
        (8, 5, 2.0),
        (0, 0, 1.0),
    ]
    new_users_df = factorisation.fold_in_users(
        spark, path, create_small_dataframe(spark, new_ratings, PAIRS_SCHEMA)
    )
    actual_df = new_users_df.select("user_id", "n_pairs", isnull("factors"))
    assert_same_rows(actual_df, [(7, 2, False), (8, 0, True)])

    factorisation.fold_in_users(
        spark, path, create_small_dataframe(spark, new_ratings, PAIRS_SCHEMA)
    )
    factors_df = AlsModel.load(spark, path).table
    user_factors, video_factors = collect_factors(factors_df)
    assert factors_df.count() == len(original_rows) + 1
    assert_same_rows(factors_df.filter("entity_id != 7"), original_rows)
    assert_users_are_optimal({7: user_factors[7]}, video_factors, new_ratings)


def test_weighted_ratings_are_equivalent_to_repeated_rows(spark, tmp_path):
    videos = [(1, 1, 7), (2, 3, 2), (3, 2, 5), (4, 1, 0)]
    videos_df = create_small_dataframe(
        spark, videos, "video_id bigint, rating int, n_train bigint"
    )
    rows = [
        (1, video_id, rating)
        for video_id, rating, n_train in videos
        for _ in range(n_train)
    ]
    weighted = collect_factors(audience.fit(videos_df, f"{tmp_path}/model").table)
    repeated = collect_factors(
        fit_als(create_small_dataframe(spark, rows, PAIRS_SCHEMA)).table
    )
    for actual, expected in zip(weighted, repeated):
        assert actual == {
            key: pytest.approx(vector, abs=1e-5) for key, vector in expected.items()
        }


def test_holdout_ratings_do_not_affect_predictions(spark, tmp_path):
    rows = [(1, 3, 4, 2), (2, 1, 5, 1), (3, 2, 0, 3), (4, 2, 3, 0)]
    videos_df = create_small_dataframe(
        spark, rows, "video_id bigint, rating int, n_train bigint, n_test bigint"
    )
    audience.fit(videos_df, f"{tmp_path}/model")
    model = AlsModel.load(spark, f"{tmp_path}/model")
    for input_df in (
        videos_df,
        videos_df.withColumn("rating", lit(9)),
        videos_df.drop("rating"),
    ):
        actual_df = audience.with_prediction(input_df, model).select(
            "video_id", F.round("prediction", 1)
        )
        assert_same_rows(actual_df, [(1, 3.0), (2, 1.0), (3, None), (4, None)])


def test_train_test_split_is_independent_of_partitioning(spark, data_dir):
    counts = read_table(spark, data_dir, "video_counts")
    split_df = audience.with_test_flag(counts)
    assert (
        split_df.drop("is_test").exceptAll(counts).isEmpty()
        and split_df.count() == counts.count()
    )
    assert audience.with_test_flag(counts.repartition(3)).exceptAll(split_df).isEmpty()


def test_train_test_split_spreads_only_skewed_keys_across_partitions(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counts = spark.range(0, 400_000, 1, 4).selectExpr(
        "IF(id < 900, nullif(id % 30, 5), -1) AS video_id",
        "nullif(id % 17, 3) AS view_count",
    )
    split_df = audience.with_test_flag(counts)
    video_partitions = split_df.select("video_id", spark_partition_id()).distinct()
    multi_partition_videos = (
        video_partitions.groupBy("video_id").count().filter("count > 1")
    )
    assert collect_tuples(multi_partition_videos.select("video_id")) == [(-1,)]

    indexed_df = splits.with_duplicate_index(counts)
    expected_df = indexed_df.withColumn("is_test", splits.is_test(indexed_df.columns))
    actual_counts, expected_counts = (
        df.groupBy(split_df.columns).count() for df in (split_df, expected_df)
    )
    assert_same_rows(actual_counts, collect_tuples(expected_counts))


@pytest.fixture(scope="module")
def odd_model(spark):
    """Build a model with quantised factors to force ties, including duplicate, scaled and zero vectors."""
    rng = np.random.default_rng(2)
    video_factors = (
        np.rint(rng.normal(size=(700, 4)) * rng.lognormal(size=(700, 1)) * 4) / 4
    )
    video_factors[100:160], video_factors[200:230], video_factors[300:303] = (
        video_factors[0],
        2 * video_factors[0],
        0,
    )
    user_factors = np.vstack([np.rint(rng.normal(size=(60, 4)) * 4) / 4, np.zeros(4)])
    rows = [
        (entity_type, entity_id, 1, vector)
        for entity_type, vectors in [("user", user_factors), ("video", video_factors)]
        for entity_id, vector in enumerate(vectors.tolist())
    ]
    schema = "side string, entity_id bigint, n_pairs bigint, factors array<float>"
    return AlsModel(create_small_dataframe(spark, rows, schema), 4)


def test_boundary_check_prunes_most_cells_without_false_negatives():
    vectors = np.random.default_rng(4).normal(size=(20_000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centroids = k_means(vectors, 40)
    cells = BoundingBalls(
        centroids, np.full(len(centroids), 2.0), np.ones(len(centroids))
    )
    scores = vectors[:100] @ vectors.T
    thresholds = np.sort(scores)[:, -10]
    is_candidate = cells.borders_on(vectors[:100], thresholds)
    query_indices, match_indices = np.nonzero(scores >= thresholds[:, None])
    assert is_candidate[query_indices, nearest(vectors, centroids)[match_indices]].all()
    assert is_candidate.mean() < 0.25
    assert cells.borders_on(vectors[:1], np.array([-np.inf])).all()
