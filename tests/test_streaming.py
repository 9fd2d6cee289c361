"""Test that incremental jobs match batch results regardless of input order, batching or restarts."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lit

from tallymap.functions.columns import is_finite, utc_day
from tallymap.operators import trends
from tallymap.operators.learning.features import Feature
from tallymap.operators.learning.logistic import LogisticModel
from tallymap.operators.spatial import proximity
from tallymap.operators.spatial.containment import contains_join
from tallymap.session import create_small_dataframe
from tallymap.sources import wkt
from tallymap.sources.tables import SCHEMAS, read_table
from tallymap.streaming import batch_folders, daily_counts
from tallymap.streaming.batch_folders import (
    AppendOnlyTable,
    PartitionedAppendTable,
    SnapshotTable,
)
from tallymap.streaming.daily_counts import DailyCounts, DailyViewTotals, NightlyTrends
from tallymap.streaming.job import read_parquet_stream
from tallymap.streaming.points import ClosePairs, CrewEnvelopes, ZoneCounts
from tallymap.streaming.scoring import SurvivalScores
from tallymap.streaming.trend_ratings import TrendRatings
from tests.awkward_rows import TABLES, make_date, make_timestamp
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_tuples,
    write_rows,
)

POINTS = [row for row in TABLES["map_points"] if row[3] != "broken"]


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def shuffle_and_split(table_name, n_batches=3):
    rows = random.Random(4).sample(TABLES[table_name], len(TABLES[table_name]))
    return [rows[i::n_batches] for i in range(n_batches)]


def expected_corrected_counts():
    reports = sorted((row[::-1] for row in TABLES["video_counts"] if None not in row))
    latest_by_key = {
        (video_id, view_date): (count, ts) for ts, view_date, count, video_id in reports
    }
    return [(*key, *report) for key, report in latest_by_key.items()]


def stop(*_):
    raise Stopped


def corrupt_partition(base_dir, partition):
    """Overwrite a partition's files with invalid bytes so that any attempt to read them fails."""
    files = list(base_dir.rglob(f"{partition}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"spoiled")
    return files


@pytest.fixture
def run_with_stops(spark, tmp_path):
    """Stream a table in three batches, crashing after the second is written to force its replay."""

    def run(table_name, make_job):
        input_dir = tmp_path / "inbox"
        job_dir = f"{tmp_path}/job"
        input_dir.mkdir()
        stream_df = read_parquet_stream(
            spark, str(input_dir), table_name, files_per_batch=1
        )
        first_batch, second_batch, third_batch = shuffle_and_split(table_name)
        write_rows(input_dir / "first.parquet", table_name, first_batch)
        make_job(job_dir).catch_up(stream_df)

        write_rows(input_dir / "second.parquet", table_name, second_batch)
        job = make_job(job_dir)
        original_update = job.update
        job.update = lambda batch_df, batch_id: stop(
            original_update(batch_df, batch_id)
        )
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job.catch_up(stream_df)

        write_rows(input_dir / "third.parquet", table_name, third_batch)
        result_df = make_job(job_dir).catch_up(stream_df)
        assert job.result.next_batch_id() == 3
        return result_df

    return run


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2), 0)
    table.write(spark.range(2), 0)
    monkeypatch.setattr(batch_folders, "publish_text", stop)
    with pytest.raises(Stopped):
        table.write(spark.range(5, 9), 1)
    assert_same_rows(table.read(), [(0,), (1,)])
    assert len(table.unused_folders()) == 2


def test_snapshots_older_than_last_two_are_reported_as_unused(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for batch_id in (8, 9, 10):
        table.write(spark.range(batch_id), batch_id)
    assert (table.read().count(), table.read(before=10).count()) == (10, 9)
    assert [int(folder.split("-")[-2]) for folder in table.unused_folders()] == [8]


def test_merge_rewrites_only_affected_date_partitions(spark, tmp_path):
    counts = DailyCounts(spark, str(tmp_path))
    first_batch = [
        (1, 5, make_date(0), make_timestamp(1)),
        (1, 6, make_date(9), make_timestamp(1)),
        (2, 7, make_date(10), make_timestamp(1)),
    ]
    for rows in (
        first_batch,
        [
            (1, 4, make_date(9), make_timestamp(2)),
            (1, None, make_date(0), make_timestamp(2)),
        ],
        [],
    ):
        counts.merge(create_small_dataframe(spark, rows, SCHEMAS["video_counts"]))
    assert sorted(row.view_count for row in counts.read().collect()) == [4, 5, 7]
    versions = Counter(path.name for path in tmp_path.glob("*/view_date=*"))
    assert [versions[name] for name in sorted(versions)] == [1, 2, 1]


def test_nightly_trends_handle_crash_and_duplicate_batch(spark, tmp_path, monkeypatch):
    schema = SCHEMAS["video_counts"]
    batches = shuffle_and_split("video_counts")
    first_df, second_df, third_df = (
        create_small_dataframe(spark, rows, schema) for rows in batches
    )
    NightlyTrends(spark, str(tmp_path)).refresh(first_df)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(batch_folders, "publish_text", stop)
        NightlyTrends(spark, str(tmp_path)).refresh(second_df)
    job = NightlyTrends(spark, str(tmp_path))
    for batch_df in (second_df, third_df, first_df):
        job.refresh(batch_df)

    assert_same_rows(job.counts.read(), expected_corrected_counts())
    result_df = job.result.read()
    assert_same_rows(
        result_df,
        collect_tuples(trends.buckets(job.counts.read()).select(*result_df.columns)),
    )


def test_nightly_refresh_does_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path
):
    job = NightlyTrends(spark, str(tmp_path))
    schema = SCHEMAS["video_counts"]
    job.refresh(
        create_small_dataframe(
            spark, [(1, 4, make_date(day), make_timestamp(1)) for day in (0, 9)], schema
        )
    )
    files = corrupt_partition(tmp_path, f"view_date={make_date(0)}")
    job.refresh(
        create_small_dataframe(
            spark, [(1, 20, make_date(9), make_timestamp(2))], schema
        )
    )
    assert collect_tuples(job.result.read()) == [(1, 12, 4, 20, trends.HOT)]
    assert corrupt_partition(tmp_path, f"view_date={make_date(0)}") == files


def test_only_changed_counts_update_running_sums(spark, tmp_path):
    job = NightlyTrends(spark, str(tmp_path))
    schema = SCHEMAS["video_counts"]
    int_min, int_max = -(2**31), 2**31 - 1
    job.refresh(
        create_small_dataframe(
            spark,
            [(i, int_min, make_date(0), make_timestamp(2)) for i in range(9)],
            schema,
        )
    )
    deltas, original_add = [], job.state.add
    job.state.add = lambda df, batch_id: deltas.append(df) or original_add(df, batch_id)
    corrected = (1, int_max, 3)
    stale = (2, 5, 1)
    unchanged = (3, int_min, 3)
    new = (9, 7, 1)
    rows = [
        (video_id, count, make_date(0), make_timestamp(offset))
        for video_id, count, offset in (corrected, stale, unchanged, new)
    ]
    job.refresh(create_small_dataframe(spark, rows, schema))
    delta_df = deltas[0].select("video_id", "view_count", "n_rows")
    assert_same_rows(delta_df, [(1, int_min, -1), (1, int_max, 1), (9, 7, 1)])


def test_merge_is_correct_with_many_tasks_and_hot_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(daily_counts, "_REPORTS_PER_TASK", 9)
    monkeypatch.setattr(daily_counts, "ROWS_PER_PART", 2)
    counts = DailyCounts(spark, str(tmp_path))
    for batch_id, rows in enumerate(shuffle_and_split("video_counts", 2)):
        hot_key_rows = [
            (777, 10 * batch_id + i, make_date(3), make_timestamp(i // 4))
            for i in range(8)
        ]
        counts.merge(
            create_small_dataframe(spark, rows + hot_key_rows, SCHEMAS["video_counts"])
        )
    assert_same_rows(
        counts.read(),
        [*expected_corrected_counts(), (777, make_date(3), 17, make_timestamp(1))],
    )


def test_merge_scans_input_once_to_plan_and_once_to_execute(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    rows = [(i, 5, make_date(i % 2), make_timestamp(1)) for i in range(10)]
    batch_df = create_small_dataframe(spark, rows, SCHEMAS["video_counts"]).coalesce(1)
    DailyCounts(spark, str(tmp_path)).merge(
        batch_df.mapInArrow(count_rows, batch_df.schema)
    )
    assert rows_read.value == 2 * len(rows)


def test_profiling_finds_all_dates_and_hot_keys(spark):
    reports_df = spark.range(500_001).selectExpr(
        "IF(id < 400000, 7, id) AS video_id",
        f"date_add(DATE '{make_date(0)}', int(id div 500000)) AS view_date",
    )
    counts_by_date, salting = daily_counts._profile_days_and_hot_keys(reports_df)
    assert counts_by_date == {make_date(0): 500_000, make_date(1): 1}
    assert collect_tuples(salting.hot_rows(reports_df).distinct()) == [
        (7, make_date(0))
    ]


def test_refresh_determines_period_without_file_scan(spark, tmp_path, monkeypatch):
    scanned_files = []
    original_period_of = trends.period_of
    monkeypatch.setattr(
        trends,
        "period_of",
        lambda df: scanned_files.extend(df.inputFiles()) or original_period_of(df),
    )
    job = NightlyTrends(spark, str(tmp_path))
    invalid_rows = [
        (1, None, make_date(30), make_timestamp(1)),
        (1, 8, None, make_timestamp(1)),
    ]
    valid_rows = [(1, 20, make_date(9), make_timestamp(1))] * 2 + [
        (None, 2, make_date(9), make_timestamp(1))
    ]
    for rows in (
        invalid_rows,
        valid_rows + invalid_rows,
        [(1, 4, make_date(0), make_timestamp(2))],
    ):
        job.refresh(create_small_dataframe(spark, rows, SCHEMAS["video_counts"]))
    assert_same_rows(job.result.read(), [(1, 12, 4, 20, 3), (None, 2, None, 2, 1)])
    assert scanned_files == []
    assert get_executed_plan(job.counts.changes([make_date(0)])).count("FileScan") == 1


def test_table_read_does_not_list_batch_folders(spark, tmp_path, monkeypatch):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    monkeypatch.setattr(batch_folders, "matching_paths", stop)
    for batch_id in range(7):
        table.write(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        assert collect_tuples(table.read()) == [(batch_id,)]


def test_daily_view_totals(spark, awkward_dir, run_with_stops):
    features_df = read_table(spark, awkward_dir, "video_features")
    languages = {row[0]: row[2] for row in TABLES["video_features"]}
    video_counts, view_totals = Counter(), Counter()
    for video_id, view_date, count, _ in expected_corrected_counts():
        video_counts[view_date, languages.get(video_id)] += 1
        view_totals[view_date, languages.get(video_id)] += count
    result_df = run_with_stops(
        "video_counts", lambda job_dir: DailyViewTotals(spark, job_dir, features_df)
    )
    assert_same_rows(
        result_df, [(*key, video_counts[key], view_totals[key]) for key in video_counts]
    )


def test_late_report_does_not_reaggregate_entire_day(spark, tmp_path, monkeypatch):
    features_df = spark.range(9).selectExpr("id AS video_id", "'en' AS video_language")
    job = DailyViewTotals(spark, str(tmp_path), features_df)
    schema = SCHEMAS["video_counts"]
    job.update(
        create_small_dataframe(
            spark, [(i, 1, make_date(0), make_timestamp(1)) for i in range(8)], schema
        ),
        0,
    )
    joined_ids = []
    original_join = type(features_df).join

    def spy_join(df, other, *args):
        if other is job.languages:
            joined_ids.extend(collect_tuples(df.select("video_id")))
        return original_join(df, other, *args)

    monkeypatch.setattr(type(features_df), "join", spy_join)
    job.update(
        create_small_dataframe(
            spark, [(8, 5, make_date(0), make_timestamp(2))], schema
        ),
        1,
    )
    assert collect_tuples(job.result.read()) == [(make_date(0), "en", 9, 13)]
    assert joined_ids == [(8,)]


def test_view_totals_handle_nulls_duplicates_and_extreme_corrections(spark, tmp_path):
    languages = [(1, "en"), (1, "en"), (2, None), (None, "de")]
    features_df = create_small_dataframe(
        spark, languages, "video_id bigint, video_language string"
    )
    job = DailyViewTotals(spark, str(tmp_path), features_df)
    int_min = -(2**31)
    int_max = 2**31 - 1
    first_batch = [
        (video_id, int_min, make_date(0), make_timestamp(2))
        for video_id in (1, 1, 2, 3, None)
    ]
    corrections = [
        (1, int_max, make_date(0), make_timestamp(3)),
        (None, 0, make_date(0), make_timestamp(2)),
    ]
    ignored_rows = [
        (2, 9, make_date(0), make_timestamp(1)),
        (3, None, make_date(0), make_timestamp(9)),
        (3, 9, None, make_timestamp(9)),
    ]
    for batch_id, rows in enumerate([first_batch, corrections + ignored_rows, []]):
        job.update(
            create_small_dataframe(spark, rows, SCHEMAS["video_counts"]), batch_id
        )
    assert_same_rows(
        job.result.read(),
        [(make_date(0), "en", 2, 2 * int_max), (make_date(0), None, 3, 2 * int_min)],
    )


def test_trend_ratings(spark, awkward_dir, run_with_stops):
    result_df = run_with_stops(
        "video_counts", lambda job_dir: TrendRatings(spark, job_dir)
    )
    expected_df = trends.buckets(read_table(spark, awkward_dir, "video_counts"))
    assert_same_rows(result_df, collect_tuples(expected_df.select(*result_df.columns)))


def test_trend_ratings_update_windows_as_date_range_expands(
    spark, awkward_dir, tmp_path
):
    counts_df = read_table(spark, awkward_dir, "video_counts")
    job = TrendRatings(spark, str(tmp_path))
    days_from_midpoint = coalesce(
        F.abs(datediff("view_date", lit(make_date(10)))), lit(0)
    )
    for batch_id, (min_days, max_days) in enumerate([(0, 7), (8, 9), (10, 10)]):
        job.update(
            counts_df.filter(days_from_midpoint.between(min_days, max_days)), batch_id
        )
    result_df = job.result.read()
    assert_same_rows(
        result_df, collect_tuples(trends.buckets(counts_df).select(*result_df.columns))
    )
    assert job.state.sums.read().filter("video_id = 11").count() == 7


def test_crew_envelopes(spark, run_with_stops):
    expected = []
    for tag in {row[3] for row in POINTS}:
        ids, xs, ys, _, timestamps = zip(*(row for row in POINTS if row[3] == tag))
        expected.append(
            (tag, len(ids), min(xs), min(ys), max(xs), max(ys), max(timestamps))
        )
    result_df = run_with_stops(
        "map_points", lambda job_dir: CrewEnvelopes(spark, job_dir)
    )
    assert_same_rows(result_df, expected)


def test_running_job_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = CrewEnvelopes(spark, f"{tmp_path}/job")
    query = job.start(
        read_parquet_stream(spark, str(input_dir), "map_points"), "100 milliseconds"
    )
    try:
        for n_files in (1, 2):
            staged_file = tmp_path / f"{n_files}.parquet"
            write_rows(
                staged_file, "map_points", [(n_files, 0.0, 0.0, "a", make_timestamp(0))]
            )
            (input_dir / staged_file.name).hardlink_to(staged_file)
            query.processAllAvailable()
            assert job.result.read().first().n_points == n_files
    finally:
        query.stop()


def test_zone_counts(spark, awkward_dir, run_with_stops):
    zones_df = wkt.polygons(read_table(spark, awkward_dir, "map_zones"))
    points_df = read_table(spark, awkward_dir, "map_points").filter(is_finite("x", "y"))
    expected_df = (
        contains_join(zones_df, points_df)
        .groupBy("zone_id", utc_day("recorded_at"))
        .count()
    )
    result_df = run_with_stops(
        "map_points", lambda job_dir: ZoneCounts(spark, job_dir, zones_df)
    )
    assert_same_rows(result_df, collect_tuples(expected_df))


@pytest.mark.parametrize("max_broadcast", [0, 1_000])
def test_close_pairs(spark, run_with_stops, monkeypatch, max_broadcast):
    monkeypatch.setattr(proximity, "MAX_BROADCAST_ROWS", max_broadcast)
    pairs = (
        (a[0], b[0], math.dist(a[1:3], b[1:3]))
        for a, b in combinations(sorted(POINTS), 2)
    )
    result_df = run_with_stops("map_points", lambda job_dir: ClosePairs(spark, job_dir))
    assert_same_rows(result_df, [pair for pair in pairs if pair[2] < 2])


def test_zone_counts_do_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    square = [(1, "POLYGON ((0 0, 0 9, 9 9, 9 0, 0 0))")]
    zones_df = wkt.polygons(
        create_small_dataframe(spark, square, "zone_id bigint, wkt string")
    )
    job = ZoneCounts(spark, str(tmp_path), zones_df)
    timestamps = [make_timestamp(0), make_timestamp(0) + timedelta(days=5)]
    points = [(i, 1.0, 1.0, "a", ts) for i, ts in enumerate(timestamps)]
    job.update(create_small_dataframe(spark, points, SCHEMAS["map_points"]), 0)
    files = corrupt_partition(tmp_path, f"recorded_day={timestamps[0].date()}")
    job.update(create_small_dataframe(spark, points[1:], SCHEMAS["map_points"]), 1)
    assert collect_tuples(job.result.read_partitions([timestamps[1].date()])) == [
        (1, timestamps[1].date(), 2)
    ]
    assert corrupt_partition(tmp_path, f"recorded_day={timestamps[0].date()}") == files


def test_close_pairs_read_only_neighbouring_tiles(spark, tmp_path):
    job = ClosePairs(spark, str(tmp_path))
    schema = "point_id bigint, x double, y double"
    job.update(
        create_small_dataframe(spark, [(1, 127.5, 9.0), (2, 300.0, 9.0)], schema), 0
    )
    files = corrupt_partition(tmp_path, "tile=2")
    job.update(create_small_dataframe(spark, [(3, 128.5, 9.0)], schema), 1)
    assert collect_tuples(job.result.read()) == [(1, 3, 1.0)]
    assert corrupt_partition(tmp_path, "tile=2") == files


def test_partition_exceeding_max_folders_is_compacted(spark, tmp_path):
    table = PartitionedAppendTable(
        spark, str(tmp_path), "id int, tile int", "tile", max_folders=2
    )
    batches = [[(0, 0), (0, 1)], [(1, 0)], [(2, 0)]]
    for batch_id in (0, 1, 2, 2):
        table.write(
            create_small_dataframe(spark, batches[batch_id], table.schema), batch_id
        )
    assert_same_rows(table.read(), [row for rows in batches for row in rows])
    assert len(table.read_partitions([0]).inputFiles()) == 1


def test_survival_scores(spark, tmp_path, run_with_stops):
    model_path = f"{tmp_path}/model"
    encoding = (Feature("sex", "female"), Feature("age"))
    LogisticModel(encoding, (2.0, -0.1), (1, 1), 1.0).save(spark, model_path)
    result_df = run_with_stops(
        "passenger_lines", lambda job_dir: SurvivalScores(spark, job_dir, model_path)
    )
    log_odds = {(1, 1): 0, (2, 1): 0, (3, None): 0.95, (4, 2**63 - 1): 0.6}
    assert_same_rows(
        result_df, [(*ids, 1 / (1 + math.exp(-x))) for ids, x in log_odds.items()]
    )
