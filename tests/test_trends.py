"""Tests for trend rule edge cases and the error bounds of the approximate queries."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import chain
from statistics import median_low

import pytest

from tallymap.operators import quantiles, trend_history, trends
from tallymap.operators.trend_history import Periods, compute_rolling_buckets
from tallymap.plans import video_profile, video_trends, video_trends_sql
from tallymap.session import create_small_dataframe
from tallymap.sources.tables import read_table
from tests.awkward_rows import BIG_ID, MAX_INT, make_date, make_timestamp
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    run_sql,
    collect_tuples,
    write_tables,
)


def is_approx_quantile(value, sorted_values, fraction):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= fraction * len(sorted_values)
        <= max_rank + tolerance
    )


@pytest.fixture(scope="module")
def rated(spark, awkward_dir):
    buckets_df = trends.buckets(read_table(spark, awkward_dir, "video_counts"))
    return {row.video_id: row for row in buckets_df.collect()}


@pytest.mark.parametrize(
    ("video", "ratio", "bucket"),
    [
        (1, 100 / 900, "Hot"),
        (2, 0.5, "Stable and popular"),
        (3, 1.25, "Everything else"),
        (5, None, "Everything else"),
        (6, 0.0, "Hot"),
        (8, None, "Everything else"),
    ],
)
def test_thresholds_are_exclusive_and_null_ratios_get_lowest_bucket(
    rated, video, ratio, bucket
):
    assert (rated[video].trend_ratio, rated[video].bucket) == (ratio, bucket)


def test_means_are_rounded_half_to_even_before_division(rated):
    assert (rated[4].count_start, rated[4].count_end, rated[4].trend_ratio) == (
        2,
        4,
        0.5,
    )


def test_sums_may_exceed_32_bits(rated):
    assert (rated[BIG_ID].count_mean, rated[BIG_ID].total_views) == (
        MAX_INT,
        3 * MAX_INT,
    )


def test_mean_equal_to_median_is_not_popular(spark):
    rows = [
        (video_id, make_date(day), views)
        for video_id, views in [(1, 5), (2, 6)]
        for day in (0, 9)
    ]
    counts_df = create_small_dataframe(
        spark, rows, "video_id bigint, view_date date, view_count int"
    )
    assert dict(
        collect_tuples(trends.buckets(counts_df).select("video_id", "rating"))
    ) == {1: 1, 2: 2}


def test_buckets_apply_custom_trend_rule(spark, awkward_dir):
    counts_df = read_table(spark, awkward_dir, "video_counts")
    buckets_df = trends.buckets(
        counts_df, rule=trends.TrendRule(1, hot_below=0.51, stable_below=1.26)
    )
    ratings = dict(collect_tuples(buckets_df.select("video_id", "rating")))
    assert (ratings[2], ratings[3], ratings[10]) == (3, 2, 1)


def test_rolling_buckets_compute_exact_median_per_period(spark):
    rng = random.Random(2)
    sizes = [rng.choice([1, 2, 3, 4, 700]) for _ in range(30)]
    views = [
        [rng.randrange(10 ** (1 + day % 7)) for _ in range(n)]
        for day, n in enumerate(sizes)
    ]
    rows = [
        (1, make_date(day), count)
        for day, counts in enumerate(views)
        for count in [*counts, None]
    ]
    counts_df = create_small_dataframe(
        spark, rows, "video_id bigint, view_date date, view_count int"
    )
    for period_days in (1, 4):
        buckets_df = compute_rolling_buckets(
            counts_df, Periods(make_date(29), 31 - period_days, period_days)
        )
        assert dict(collect_tuples(buckets_df.select("as_of_date", "median"))) == {
            make_date(day + period_days - 1): median_low(
                chain(*views[day : day + period_days])
            )
            for day in range(31 - period_days)
        }


def test_history_explodes_periods_after_shuffle(spark, awkward_dir):
    plan = get_executed_plan(video_trends.trend_bucket_history(spark, awkward_dir))
    assert plan.index("Generate explode(sequence") < plan.index("Exchange")


def test_history_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(trend_history, "_ROWS_PER_TASK", 2)
    counts_df = spark.range(999).selectExpr(
        "id AS video_id", f"DATE '{make_date(0)}' AS view_date", "7 AS view_count"
    )
    assert ", 500), REPARTITION_BY_NUM" in get_executed_plan(
        compute_rolling_buckets(counts_df, Periods(make_date(1), 2, 2))
    )


def test_counts_far_from_median_are_not_ranked_individually(spark, monkeypatch):
    ranked_row_counts = []
    original_running_totals = quantiles.running_totals

    def spy_running_totals(df, *args):
        ranked_row_counts.append(df.count())
        return original_running_totals(df, *args)

    monkeypatch.setattr(quantiles, "running_totals", spy_running_totals)
    counts_df = spark.range(20_000).selectExpr(
        "id AS video_id", f"DATE '{make_date(0)}' AS view_date", "int(id) AS view_count"
    )
    buckets_df = compute_rolling_buckets(counts_df, Periods(make_date(2), 3, 3))
    assert collect_tuples(buckets_df.select("median").distinct()) == [(9_999,)]
    assert sum(ranked_row_counts) < 5_000


@pytest.mark.parametrize("rows_per_video", [40, 10_000])
def test_history_matches_sql_with_skew_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, rows_per_video
):
    monkeypatch.setattr(trend_history, "_ROWS_PER_VIDEO", rows_per_video)
    rng = random.Random(3)
    video_ids = [1] * 20 + [None] * 20 + list(range(2, 60))
    views = [None, 0, -5, -MAX_INT - 1, MAX_INT, *range(990, 1_030)]
    dates = [None, *(make_date(day) for day in range(34) if day != 20)]
    rows = [
        (*map(rng.choice, (video_ids, views, dates)), make_timestamp(0))
        for _ in range(700)
    ]
    rows += (
        rows[:100]
        + [(60, None, make_date(5), make_timestamp(0))] * 90
        + [(61, None, make_date(35), make_timestamp(0))]
    )
    input_dir = write_tables(tmp_path, video_counts=rows)
    history_df = video_trends.trend_bucket_history(spark, input_dir)
    assert_matches_sql(history_df, video_trends_sql.BUCKET_HISTORY, input_dir)


def test_buckets_use_one_shuffle_and_no_join(spark, data_dir):
    plan = get_executed_plan(video_trends.trend_buckets(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
    assert "received_at" not in plan


def test_approximate_buckets_are_consistent_with_estimated_median(spark, data_dir):
    query = (
        "SELECT view_count FROM video_counts WHERE view_count IS NOT NULL ORDER BY 1"
    )
    views = run_sql(query, data_dir)["view_count"].to_pylist()
    actual_rows = video_trends.approx_trend_buckets(spark, data_dir).collect()
    (median,) = {row.median_views for row in actual_rows}
    assert is_approx_quantile(median, views, 0.5)
    for _, mean, ratio, _, rating in actual_rows:
        is_popular_with_ratio = ratio is not None and mean > median
        assert rating == (
            1 + (ratio < 1.25) + (ratio < 0.5) if is_popular_with_ratio else 1
        )


def test_approximate_daily_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = """SELECT view_date, list(view_count ORDER BY view_count) FROM video_counts
        WHERE view_count IS NOT NULL AND view_date IS NOT NULL GROUP BY 1"""
    views_by_date = dict(collect_tuples(run_sql(query, data_dir)))
    actual_rows = collect_tuples(video_profile.approx_view_quantiles(spark, data_dir))
    assert len(actual_rows) == 3 * len(views_by_date)
    for view_date, pct, n_values, value in actual_rows:
        assert n_values == len(views_by_date[view_date])
        assert is_approx_quantile(value, views_by_date[view_date], pct / 100)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_distinct_video_estimates_are_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    video_ids_by_date = defaultdict(list)
    for video_id, count, view_date, _ in collect_tuples(
        read_table(spark, input_dir, "video_counts")
    ):
        if view_date and (count or 0) > 0:
            video_ids_by_date[view_date].append(video_id)
    actual_rows = collect_tuples(video_profile.approx_distinct_videos(spark, input_dir))
    assert {row[0]: row[1] for row in actual_rows} == {
        date: len(ids) for date, ids in video_ids_by_date.items()
    }
    for view_date, _, *estimates in actual_rows:
        for window_days, estimate in zip((1, 3, 999), estimates):
            window_dates = [
                date
                for date in video_ids_by_date
                if 0 <= (view_date - date).days < window_days
            ]
            exact_count = len(
                {
                    video_id
                    for date in window_dates
                    for video_id in video_ids_by_date[date]
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.05)
