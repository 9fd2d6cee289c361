"""Incremental trend ratings over the full history of a stream of view reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallymap.operators import trends
from tallymap.operators.quantiles import lower_median
from tallymap.session import run_concurrently
from tallymap.streaming.batch_folders import SnapshotTable
from tallymap.streaming.job import StreamingJob

_FREQUENCIES_SCHEMA = "view_count int, n_rows bigint"
_SUMS_SCHEMA = (
    "video_id bigint, view_date date, n_rows bigint, n_values bigint, view_count bigint"
)
_RATINGS_SCHEMA = "video_id bigint, n_rows bigint, count_mean bigint, rating int"


class TrendState:
    """Aggregate state for rating every video without retaining the raw daily rows.

    The state holds the frequency of each view count (for the median) and each video's daily sums
    within the start and end windows. The windows only move outwards, so all days between them are
    rolled up into one row with a null date, and the state does not grow over time.

    To avoid a scan of the reports and sums, pass ``known_days``: a callable returning a DataFrame
    of every ``view_date`` seen so far, including those in the current micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        rule: trends.TrendRule,
        known_days: Callable[[], DataFrame] | None = None,
    ):
        self.rule = rule
        self.known_days = known_days
        self.frequencies = SnapshotTable(
            spark, f"{base_dir}/frequencies", _FREQUENCIES_SCHEMA
        )
        self.sums = SnapshotTable(spark, f"{base_dir}/sums", _SUMS_SCHEMA)

    def add(self, reports: DataFrame, batch_id: int) -> DataFrame:
        """Merge the reports into the state and return the updated ratings.

        Each report is weighted by ``n_rows``; a negative weight retracts it.
        """
        median, period = run_concurrently(
            self.sums.spark,
            lambda: self._add_frequencies(reports, batch_id),
            lambda: self._add_sums(reports, batch_id),
        )
        videos = trends.indicators(
            self.sums.read(),
            period,
            F.sum("n_rows").alias("n_rows"),
            window_days=self.rule.window_days,
            n_values="n_values",
        )
        return trends.with_rating(videos, lit(median), self.rule)

    def _add_frequencies(self, reports: DataFrame, batch_id: int) -> int | None:
        combined = self.frequencies.read(before=batch_id).union(
            reports.select("view_count", "n_rows")
        )
        frequencies = combined.groupBy("view_count").agg(
            F.sum("n_rows").alias("n_rows")
        )
        self.frequencies.write(frequencies.filter("n_rows > 0"), batch_id)
        return lower_median(self.frequencies.read(), "view_count", weight="n_rows")

    def _add_sums(self, reports: DataFrame, batch_id: int) -> trends.Period:
        delta_exprs = (
            "n_rows",
            "nvl2(view_count, n_rows, 0)",
            "bigint(view_count) * n_rows",
        )
        deltas = reports.selectExpr("video_id", "view_date", *delta_exprs)
        combined = self.sums.read(before=batch_id).union(deltas)
        dates_df = self.known_days() if self.known_days else combined
        period = trends.period_of(dates_df)
        days = self.rule.window_days
        date_expr = f"IF({period.starts_with(days)} OR {period.ends_with(days)}, view_date, NULL)"
        # A video's rows span many files, so partial aggregation before the shuffle saves little.
        # Repartitioning co-locates its sums in one file for the downstream rating aggregation.
        by_video = combined.repartition("video_id")
        sums = by_video.groupBy("video_id", expr(date_expr).alias("view_date")).agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_values", "view_count"))
        )
        self.sums.write(sums, batch_id)
        return period


class TrendRatings(StreamingJob):
    """Maintain video ratings that match :func:`trends.buckets` over all rows ingested so far."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        rule: trends.TrendRule = trends.TrendRule(),
    ):
        super().__init__(base_dir)
        self.state = TrendState(spark, base_dir, rule)
        self.result = SnapshotTable(spark, f"{base_dir}/ratings", _RATINGS_SCHEMA)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Scan the micro-batch once, update the state and recompute all ratings from the state."""
        reports = batch_df.selectExpr(
            "video_id", "view_date", "view_count", "1 AS n_rows"
        ).persist()
        try:
            self.result.write(self.state.add(reports, batch_id), batch_id)
        finally:
            reports.unpersist()
