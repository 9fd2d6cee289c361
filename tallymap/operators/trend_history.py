"""Compute trend ratings for multiple periods at once, each with its own windows and median."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_sub,
    datediff,
    expr,
    inline,
    lit,
    zeroifnull,
)

from tallymap.operators import trends
from tallymap.operators.quantiles import lower_median_by
from tallymap.operators.skew import SaltingPlan
from tallymap.storage import materialize

# Aggregate this many periods per group to greatly reduce the replication of daily rows.
_PERIODS_PER_GROUP = 4
_ROWS_PER_TASK = 500_000
# Videos with several times this many rows would cause skew, so they are pre-aggregated by day.
_ROWS_PER_VIDEO = 10_000
_BINS_PER_DOUBLING = 32
_BIN = f"int(signum(view_count) * log2(1 + abs(double(view_count))) * {_BINS_PER_DOUBLING})"


@dataclass(frozen=True)
class Periods:
    """``count`` periods of ``days`` days, indexed backwards from period 0, ending on ``last_day``.

    Each period ends ``step_days`` before the next. A row's ``age`` is in days before ``last_day``.
    """

    last_day: date | None
    count: int
    days: int
    step_days: int = 1

    @property
    def newest(self) -> str:
        """SQL for the lowest index of a period that starts on or before a row's date."""
        return f"greatest(floor((age - {self.days}) / {self.step_days}) + 1, 0)"

    @property
    def oldest(self) -> str:
        """SQL for the highest index of a period that ends on or after a row's date."""
        return f"least(floor(age / {self.step_days}), {self.count - 1})"

    def covered(self, rows: DataFrame) -> DataFrame:
        """Add ``age`` and keep only the rows that fall in at least one period."""
        with_age = rows.withColumn("age", datediff(lit(self.last_day), "view_date"))
        return with_age.filter(f"age IS NOT NULL AND {self.newest} <= {self.oldest}")

    def each_of_row(self, group_size: int = 1) -> Column:
        """Return an expression that explodes a row into its periods, or their period groups."""
        newest, oldest = (
            f"{bound} div {group_size}" for bound in (self.newest, self.oldest)
        )
        return expr(f"explode(sequence({newest}, {oldest}))")

    def each_age(self) -> Column:
        """Return an expression that explodes a row's ``period`` into the ages it covers."""
        min_age = f"int(period * {self.step_days})"
        return expr(f"explode(sequence({min_age}, {min_age} + {self.days - 1}))")


@dataclass(frozen=True)
class DailyAggregates:
    """Daily rows, pre-aggregated for computing medians and handling skewed videos.

    ``frequencies`` is a materialized table of ``n_rows`` per ``view_date`` and ``view_count``,
    covering all rows. Skewed videos (``hot_key``) are counted separately in it, by ``video_id``.
    ``other_rows`` holds the daily rows of all other videos.
    """

    frequencies: DataFrame
    other_rows: DataFrame

    @classmethod
    def of(cls, counts: DataFrame) -> DailyAggregates:
        """Detect skewed videos and build the frequency table."""
        salting = SaltingPlan.measure(counts, ["video_id"], _ROWS_PER_VIDEO)
        flagged = salting.with_hot_flag(counts, "hot_key")
        hot_video_id = expr("IF(hot_key, video_id, NULL)").alias("video_id")
        frequencies = flagged.groupBy(
            "view_date", "view_count", "hot_key", hot_video_id
        ).agg(F.count("*").alias("n_rows"))
        return cls(materialize(frequencies, "frequencies"), salting.other_rows(counts))


def compute_rolling_buckets(
    counts: DataFrame,
    periods: Periods,
    rule: trends.TrendRule = trends.TrendRule(),
    tally: DailyAggregates | None = None,
) -> DataFrame:
    """Compute indicators and ``rating`` per ``as_of_date`` for each video with rows in that period.

    Overlapping periods require daily aggregates, which are computed if ``tally`` is not provided.
    """
    covered = periods.covered(counts)
    if periods.step_days < periods.days:
        tally = tally or DailyAggregates.of(covered)
        frequencies = _compact_frequencies(periods.covered(tally.frequencies), periods)
        means = _means(
            _repartition_by_video(tally, periods), periods, rule.window_days, "n_values"
        )
    else:
        # Rows are not replicated across periods, so partial aggregation before the shuffle is effective.
        frequencies = covered.groupBy("age", "view_count").agg(
            F.count("*").alias("n_rows")
        )
        means = _means(covered, periods, rule.window_days)

    offset_days = (col("period") * periods.step_days).cast("int")
    videos = (
        trends.with_trend_ratio(means)
        # Safe to broadcast: there is one median per period, so at most one per calendar day.
        .join(
            broadcast(_compute_period_medians(frequencies, "view_count", periods)),
            "period",
            "left",
        ).withColumn("as_of_date", date_sub(lit(periods.last_day), offset_days))
    )
    return trends.with_rating(videos, col("median"), rule)


def _compute_period_medians(
    frequencies: DataFrame, column: str, periods: Periods
) -> DataFrame:
    by_period = frequencies.withColumn("period", periods.each_of_row())
    return lower_median_by(by_period, ["period"], column, weight="n_rows")


def _compact_frequencies(frequencies: DataFrame, periods: Periods) -> DataFrame:
    """Compact the frequency table while preserving the exact median of every period.

    Logarithmic bins locate each median. Every other bin can be collapsed to its minimum count,
    since all of its values lie on the same side of that median.
    """
    n_rows = F.sum("n_rows").alias("n_rows")
    binned = frequencies.withColumn("bin", expr(_BIN))
    median_bins = (
        _compute_period_medians(
            binned.groupBy("age", "bin").agg(n_rows), "bin", periods
        )
        .select(periods.each_age().alias("age"), col("median").alias("bin"))
        .distinct()
        .withColumn("in_middle", lit(True))
    )
    # There is one median bin per period and day, so the date range bounds the broadcast size.
    return (
        binned.join(broadcast(median_bins), ["age", "bin"], "left")
        .groupBy(
            "age", "bin", expr("IF(in_middle, view_count, NULL)").alias("exact_count")
        )
        .agg(F.min("view_count").alias("view_count"), n_rows)
    )


def _repartition_by_video(tally: DailyAggregates, periods: Periods) -> DataFrame:
    """Repartition by video, with each row holding the sum of ``n_values`` counts.

    The partition count scales with the row count. A video's days may span many files, so
    aggregating periods before this shuffle would hold a wide aggregation buffer for nearly every
    row. Skewed videos are pre-aggregated to one row per day.
    """
    frequencies = periods.covered(tally.frequencies)
    other_rows = periods.covered(tally.other_rows)
    n_rows = (
        frequencies.filter("NOT hot_key").agg(zeroifnull(F.sum("n_rows"))).first()[0]
    )
    cores = other_rows.sparkSession.sparkContext.defaultParallelism
    unaggregated = other_rows.selectExpr(
        "video_id", "age", "view_count", "nvl2(view_count, 1, 0) AS n_values"
    )
    hot_totals = (
        frequencies.filter("hot_key")
        .groupBy("video_id", "age")
        .agg(
            expr("sum(view_count * n_rows) AS view_count"),
            expr("sum(nvl2(view_count, n_rows, 0)) AS n_values"),
        )
    )
    return unaggregated.union(hot_totals).repartition(
        max(n_rows // _ROWS_PER_TASK + 1, cores), "video_id"
    )


def _means(
    covered: DataFrame, periods: Periods, window_days: int, n_values: str | None = None
) -> DataFrame:
    group_size = min(max(periods.count, 1), _PERIODS_PER_GROUP)
    window_days = min(window_days, periods.days)

    def build_age_filter(min_age: int, n_days: int) -> str:
        return f"age_in_group >= {min_age} AND age_in_group < {min_age + n_days}"

    def summarize_period(index: int) -> Column:
        min_age = index * periods.step_days
        in_period = build_age_filter(min_age, periods.days)
        in_end_window = build_age_filter(min_age, window_days)
        in_start_window = build_age_filter(
            min_age + periods.days - window_days, window_days
        )
        means = trends.window_means_sql(
            in_period, in_start_window, in_end_window, n_values
        )
        return expr(
            f"struct(first_period + {index} AS period, any({in_period}) AS seen, {means})"
        )

    return (
        covered.withColumn("group_no", periods.each_of_row(group_size))
        .withColumn("first_period", col("group_no") * group_size)
        .withColumn("age_in_group", expr(f"age - first_period * {periods.step_days}"))
        .groupBy("video_id", "first_period")
        .agg(array(*map(summarize_period, range(group_size))).alias("summaries"))
        .select("video_id", inline("summaries"))
        .filter(f"seen AND period < {periods.count}")
        .drop("seen")
    )
