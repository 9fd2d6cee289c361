"""Streaming inference on raw passenger CSV lines using a saved classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymap.operators.learning.logistic import LogisticModel
from tallymap.operators.passengers import has_complete_inputs
from tallymap.sources.csv import validate_lines
from tallymap.sources.tables import SCHEMAS
from tallymap.streaming.batch_folders import AppendOnlyTable
from tallymap.streaming.job import StreamingJob


class SurvivalScores(StreamingJob):
    """Predict the survival probability for each valid line with no missing input features."""

    def __init__(self, spark: SparkSession, base_dir: str, model_path: str):
        super().__init__(base_dir)
        self.model = LogisticModel.load(spark, model_path)
        self.result = AppendOnlyTable(
            spark,
            f"{base_dir}/scores",
            "line_id bigint, passenger_id bigint, probability double",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Parse and score each line independently. This is stateless and requires no shuffle."""
        valid_lines = validate_lines(stream_df, SCHEMAS["passengers"]).filter(
            "reason IS NULL"
        )
        passengers = valid_lines.select("line_id", "record.*").filter(
            has_complete_inputs()
        )
        return self.model.score(passengers)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch's scores to the result table."""
        self.result.write(batch_df, batch_id)
