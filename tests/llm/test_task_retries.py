"""Tests that operators with a shuffle return the same results when failed tasks are retried."""

import pytest
from pyspark import TaskContext

from tests.llm.corpora import make_documents_df, generate_text
from tests.llm.test_odd_tables import OPERATORS
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize(
    "name",
    [
        "context mixing",
        "word counts",
        "near duplicates",
        "language",
        "packing",
        "passages",
    ],
)
def test_task_retry_does_not_drop_or_duplicate_rows(spark, name):
    def fail_on_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.partitionId() == 1 and task.attemptNumber() == 0:
            raise OSError("made-up executor failure")

    docs = make_documents_df(
        spark, [generate_text(40 + i % 3, i % 20) for i in range(90)]
    )
    flaky_df = docs.mapInArrow(fail_on_first_attempt, docs.schema)
    assert_same_rows(OPERATORS[name](flaky_df), collect_tuples(OPERATORS[name](docs)))
