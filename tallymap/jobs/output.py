"""Output handling for job tables and reports."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymap.session import run_concurrently
from tallymap.storage import matching_paths, new_output_path, write_table

logger = logging.getLogger(__name__)


class JobOutput:
    """A job's data ``tables`` and human-readable ``reports``, each written once and read back.

    Output is never overwritten, so every run needs its own folder. If none is given, a new
    folder on shared storage is used.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        if folder and matching_paths(spark, folder, "*"):
            raise FileExistsError(
                f"{folder} is not empty; give every run its own output folder"
            )
        self._spark = spark
        self.folder = folder or new_output_path(spark, job)
        self.tables: dict[str, DataFrame] = {}
        self.reports: dict[str, DataFrame] = {}

    def add_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table and read it back. Downstream steps should use the returned DataFrame."""
        self.tables[name] = self._write(name, rows)
        return self.tables[name]

    def add_reports(self, **reports: DataFrame) -> None:
        """Write multiple reports concurrently."""
        write_tasks = (
            partial(self._write, f"reports/{name}", df) for name, df in reports.items()
        )
        self.reports.update(zip(reports, run_concurrently(self._spark, *write_tasks)))

    def _write(self, name: str, rows: DataFrame) -> DataFrame:
        stored_df = write_table(rows, f"{self.folder}/{name}")
        logger.info("Wrote %s/%s", self.folder, name)
        return stored_df
