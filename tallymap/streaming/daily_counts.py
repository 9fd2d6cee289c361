"""Tables that keep one view count per video and day, handling duplicate and corrected reports.

For each video and day, the most recently received report is kept; ties go to the higher count.
Because this is a max aggregation, results are unaffected by out-of-order or replayed batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, isnull, rand

from tallymap.operators import trends
from tallymap.operators.ordering import top_k_per_group
from tallymap.operators.skew import ROWS_PER_PART, SaltingPlan
from tallymap.session import run_concurrently, create_small_dataframe
from tallymap.storage import materialize, drop_scratch_tables
from tallymap.streaming.batch_folders import PartitionedTable, SnapshotTable
from tallymap.streaming.job import StreamingJob
from tallymap.streaming.trend_ratings import TrendState

_KEY = ("video_id", "view_date")
_PRECEDENCE = ("received_at", "view_count")
_REPORTS_PER_TASK = 1_000_000
_SAMPLES_PER_PARTITION = 40


class DailyCounts:
    """The latest report for each video and day. A batch touches only the days it contains.

    Each stored row also has ``change``: its count delta in the day's last merge, null for inserts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "video_id bigint, view_date date, view_count int, received_at timestamp, change bigint"
        self.table = PartitionedTable(
            spark, folder, schema, "view_date", rebalance=False
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.table.read().drop("change")

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> list[date]:
        """Atomically upsert a batch of reports and return the affected days.

        Reports with a null date or count are ignored.
        """
        batch_id = self.table.next_batch_id() if batch_id is None else batch_id
        reports_df = batch_df.filter("view_date IS NOT NULL AND view_count IS NOT NULL")
        reports_per_day, salting = _profile_days_and_hot_keys(reports_df)
        stored_df = self.table.read_partitions(reports_per_day, before=batch_id).drop(
            "change"
        )
        reports_df = reports_df.select(*stored_df.columns)
        if salting.parts:
            latest_hot_df = top_k_per_group(
                salting.hot_rows(reports_df), _KEY, list(map(desc, _PRECEDENCE)), 1
            )
            reports_df = salting.other_rows(reports_df).union(
                latest_hot_df.drop("place")
            )
        candidates_df = stored_df.withColumn(
            "stored_count", col("view_count")
        ).unionByName(reports_df, allowMissingColumns=True)
        repartitioned_df = _repartition_by_day(
            candidates_df, reports_per_day + _count_rows_per_day(stored_df)
        )
        latest_df = repartitioned_df.mapInArrow(
            _select_latest_reports, repartitioned_df.schema
        )
        change = col("view_count").cast("long") - col("stored_count")
        self.table.write(latest_df.withColumn("change", change), batch_id)
        return sorted(reports_per_day)

    def changes(self, days: list[date]) -> DataFrame:
        """Return the counts added (``n_rows`` 1) and retracted (-1) by each day's last merge."""
        changed_df = self.table.read_partitions(days).filter(
            "change IS NULL OR change != 0"
        )
        signs = expr("explode(IF(change IS NULL, array(1), array(1, -1)))")
        count_expr = (
            "IF(n_rows = 1, view_count, int(view_count - change)) AS view_count"
        )
        return changed_df.withColumn("n_rows", signs).selectExpr(
            *_KEY, count_expr, "n_rows"
        )


class NightlyTrends:
    """Trend buckets computed from the corrected counts and refreshed after each batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: trends.TrendRule = trends.TrendRule(),
    ):
        self.counts = DailyCounts(spark, f"{folder}/counts")
        self.state = TrendState(
            spark, folder, rule, known_days=self.counts.table.partitions
        )
        self.result = SnapshotTable(
            spark,
            f"{folder}/buckets",
            "video_id bigint, count_mean bigint, count_start bigint, count_end bigint, rating int",
        )

    def refresh(self, batch_df: DataFrame) -> None:
        """Merge a batch and recompute all ratings, since a batch shifts the windows and the median.

        Ratings come from running sums that are updated with only new and corrected counts, so no
        other days are read. If interrupted, retry with the same batch.
        """
        batch_id = self.result.next_batch_id()
        days = self.counts.merge(batch_df, batch_id)
        self.result.write(self.state.add(self.counts.changes(days), batch_id), batch_id)


class DailyViewTotals(StreamingJob):
    """Video counts and corrected view totals per day and language, from a stream of reports.

    The totals are running sums, so ``features`` must be static: once a video has been counted,
    its language must not change for as long as the folder is in use.
    """

    def __init__(self, spark: SparkSession, folder: str, features: DataFrame):
        super().__init__(folder)
        self.languages = features.select("video_id", "video_language")
        self.counts = DailyCounts(spark, f"{folder}/counts")
        self.result = SnapshotTable(
            spark,
            f"{folder}/totals",
            "view_date date, video_language string, n_videos bigint, total_views bigint",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the reports and apply only the new and corrected counts to the totals."""
        days = self.counts.merge(batch_df, batch_id)
        changes_df = (
            self.counts.changes(days)
            .join(self.languages, "video_id", "left")
            .selectExpr(
                "view_date", "video_language", "n_rows", "bigint(view_count) * n_rows"
            )
        )
        totals_df = (
            self.result.read(before=batch_id)
            .union(changes_df)
            .groupBy("view_date", "video_language")
            .agg(*(F.sum(name).alias(name) for name in ("n_videos", "total_views")))
        )
        self.result.write(totals_df, batch_id)


def _profile_days_and_hot_keys(
    reports_df: DataFrame,
) -> tuple[Counter[date], SaltingPlan]:
    """Compute exact report counts per day and a salting plan for hot keys in a single scan.

    The scan counts all reports by day and a sample of them by key. The sample affects only how
    reports are partitioned, never which ones are kept.
    """
    samples_per_partition = min(_SAMPLES_PER_PARTITION, ROWS_PER_PART)
    flagged_df = reports_df.withColumn(
        "drawn", rand(0) < samples_per_partition / ROWS_PER_PART
    )
    keys_df = flagged_df.selectExpr(
        "view_date", "drawn", "IF(drawn, video_id, NULL) AS video_id"
    )
    counts_df = keys_df.groupingSets(
        [["view_date"], keys_df.columns], *keys_df.columns
    ).count()
    is_day_total = isnull("drawn")
    is_frequent = expr(f"drawn AND count >= {samples_per_partition}")
    stats_df = materialize(
        counts_df.filter(is_day_total | is_frequent), "delivery-sizes"
    )
    sample_df = stats_df.filter(is_frequent).select(
        *_KEY, expr("explode(sequence(1, count))")
    )
    day_counts, salting = run_concurrently(
        reports_df.sparkSession,
        stats_df.filter(is_day_total).select("view_date", "count").collect,
        lambda: SaltingPlan.measure(sample_df, _KEY, samples_per_partition),
    )
    drop_scratch_tables(stats_df)
    return Counter(dict(day_counts)), salting


def _count_rows_per_day(rows: DataFrame) -> Counter[date]:
    return Counter(dict(rows.groupBy("view_date").count().collect()))


def _repartition_by_day(rows: DataFrame, rows_per_day: Counter[date]) -> DataFrame:
    """Range-partition rows evenly by day and video hash, keeping each key in one partition.

    Larger inputs use more tasks rather than larger sorts, and a day spans no more files than needed.
    """
    spark = rows.sparkSession
    total_rows = rows_per_day.total()
    min_tasks = min(spark.sparkContext.defaultParallelism, total_rows // ROWS_PER_PART)
    n_tasks = max(total_rows // _REPORTS_PER_TASK + 1, min_tasks)
    day_ranges = zip(
        rows_per_day,
        accumulate(rows_per_day.values(), initial=0),
        rows_per_day.values(),
    )
    days_df = create_small_dataframe(
        spark, day_ranges, "view_date date, day_start bigint, day_size bigint"
    )
    position_expr = "day_start + pmod(xxhash64(video_id), day_size)"
    partition_id = expr(
        f"int(({position_expr}) div {total_rows // n_tasks + 1}) AS task"
    )
    # A broadcast table uses far less memory with an integer join key.
    days_df = days_df.selectExpr(
        "unix_date(view_date) AS day_no", "day_start", "day_size"
    )
    joined_df = rows.join(broadcast(days_df), expr("unix_date(view_date) = day_no"))
    return (
        joined_df.select(*rows.columns, partition_id)
        .repartitionById(n_tasks, "task")
        .drop("task")
    )


def _select_latest_reports(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the latest report for each key in a partition, with the key's ``stored_count``."""
    if not (batches := list(batches)):
        return
    reports = pa.concat_batches(batches).sort_by(
        [(name, "descending") for name in _PRECEDENCE]
    )
    value_columns = [*_PRECEDENCE, "stored_count"]
    # Nulls sort last, and "first" returns the first non-null value.
    groups = pa.table(reports).group_by(list(_KEY), use_threads=False)
    latest = groups.aggregate([(name, "first") for name in value_columns])
    renamed = latest.rename_columns({f"{name}_first": name for name in value_columns})
    yield from renamed.select(reports.schema.names).to_batches()
