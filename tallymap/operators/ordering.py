"""Ranks and running totals that avoid moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallymap.functions.columns import long_array
from tallymap.storage import materialize

# monotonically_increasing_id() holds the position within the partition in its low 33 bits.
_POSITION_MASK = 2**33 - 1


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str = "place"
) -> DataFrame:
    """Add a 1-based global row number in the given order.

    Rows are sorted and numbered within each partition; only the partition sizes are collected.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumns(
            {
                "_slice": spark_partition_id(),
                name: monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
            }
        ),
        "sorted",
    )
    sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    return sorted_df.withColumn(
        name, col(name) + get(long_array(offsets), "_slice")
    ).drop("_slice")


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: Column | str, amounts: Sequence[str]
) -> DataFrame:
    """Add ``<amount>_so_far`` (including the current row) and ``<amount>_total`` per group.

    ``order`` must be unique within a group. Groups are range-partitioned on it; each partition
    is summed independently and then offset by the totals of the preceding partitions.
    """
    # Wrap the group keys in a struct to make the join null-safe.
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, order).withColumn(
            "_slice", spark_partition_id()
        ),
        "sliced",
    ).withColumn("_group", struct(lit(0), *keys))
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*(F.sum(amount).alias(amount) for amount in amounts))
        .select(
            "_group",
            "_slice",
            *(
                zeroifnull(F.sum(a).over(preceding_window)).alias(f"{a}_before")
                for a in amounts
            ),
            *(F.sum(a).over(group_window).alias(f"{a}_total") for a in amounts),
        )
    )
    partition_window = Window.partitionBy("_group", "_slice").orderBy(order)
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    return partitioned_df.join(offsets_df, ["_group", "_slice"]).select(
        *rows.columns,
        *(
            (col(f"{a}_before") + F.sum(a).over(running_window)).alias(f"{a}_so_far")
            for a in amounts
        ),
        *(f"{a}_total" for a in amounts),
    )
