"""Base class and source reader for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymap.sources.tables import SCHEMAS
from tallymap.streaming.batch_folders import BatchFolders


def read_parquet_stream(
    spark: SparkSession, source_dir: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files as they arrive in ``source_dir``, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_dir)


class StreamingJob(ABC):
    """Maintains a ``result`` table under ``folder`` and resumes from its checkpoint on restart.

    Jobs set no watermark because late-arriving rows must always be included.
    """

    result: BatchFolders

    def __init__(self, folder: str):
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Replaying the latest batch is idempotent."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process new rows every ``interval``, or if it is unset, process available rows and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.update)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available rows and return the result table."""
        self.start(stream_df).awaitTermination()
        return self.result.read()
