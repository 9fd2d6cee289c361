"""Test that results are unchanged when tasks fail mid-execution and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallymap.operators.ordering import with_global_row_number
from tallymap.operators.quantiles import lower_median_by
from tallymap.operators.skew import salted_join
from tallymap.operators.spatial.clusters import cluster_points
from tests.support import assert_same_rows, collect_tuples

OPERATIONS = {
    "ranks": lambda df: with_global_row_number(df, ["x", "id"]),
    "medians": lambda df: lower_median_by(df, ["key"], "x"),
    "clusters": lambda df: cluster_points(df, "id", 2),
    "salted join": lambda df: salted_join(
        df,
        df.groupBy("key").agg(F.max("y")),
        ["key"],
        spread_by=["id"],
        rows_per_part=50,
    ),
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_task_retry_does_not_drop_or_duplicate_rows(spark, name):
    def fail_on_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() == 1 and task_context.attemptNumber() == 0:
            raise OSError("made-up executor failure")

    df = spark.range(0, 900, 1, 3).selectExpr(
        "id",
        "least(id % 9, 3) AS key",
        "double(id * 37 % 61) AS x",
        "double(id * id % 53) AS y",
    )
    flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    assert_same_rows(OPERATIONS[name](flaky_df), collect_tuples(OPERATIONS[name](df)))
