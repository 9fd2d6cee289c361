"""Compare Bloom filter joins against standard Spark joins."""

import pytest

from tallymap.operators import screening
from tallymap.operators.screening import bloom_filter_join
from tallymap.operators.skew import salted_join
from tests.support import assert_same_rows, collect_tuples

TOO_WIDE = 2**30


@pytest.fixture
def rows(spark):
    """Return a DataFrame with skewed 32-bit join keys: a third are 0 and some are null."""
    key_expr = "int(CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id END) AS key"
    return spark.range(0, 30_000, 1, 4).selectExpr("id", key_expr)


@pytest.fixture
def shuffled(monkeypatch):
    """Record the left-side row count of each `salted_join` call."""
    row_counts = []

    def salted_join_spy(df, *args):
        row_counts.append(df.count())
        return salted_join(df, *args)

    monkeypatch.setattr(screening, "salted_join", salted_join_spy)
    return row_counts


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_standard_join(spark, rows, how):
    key_expr = "CASE WHEN id = 5 THEN NULL WHEN id = 6 THEN 1L << 40 ELSE id div 2 * 7 END AS key"
    lookup_df = spark.range(5_000).selectExpr(key_expr, "id AS name")
    actual_df = bloom_filter_join(rows, lookup_df, ["key"], how, row_bytes=TOO_WIDE)
    expected_df = rows.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df, collect_tuples(expected_df))


def test_shuffles_only_matches_and_few_false_positives(spark, rows, shuffled):
    lookup_df = spark.range(7, 30_000, 7).toDF("key")
    n_unmatched = bloom_filter_join(
        rows, lookup_df, ["key"], "left_anti", row_bytes=TOO_WIDE
    ).count()
    assert 30_000 - n_unmatched <= shuffled[0] < 30_000 - n_unmatched + 200


def test_skips_bloom_filter_when_table_is_small_or_filter_is_saturated(
    spark, rows, shuffled
):
    lookup_df = spark.range(20_000).toDF("key")
    small_table_result = bloom_filter_join(rows, lookup_df, ["key"])
    assert shuffled == []
    saturated_result = bloom_filter_join(
        rows, lookup_df, ["key"], row_bytes=TOO_WIDE, max_filter_bytes=4096
    )
    assert shuffled == [30_000]
    assert_same_rows(saturated_result, collect_tuples(small_table_result))
