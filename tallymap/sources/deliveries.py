"""Load the jobs' input CSV files as typed DataFrames with the library's column names."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymap.sources import csv
from tallymap.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

# Passenger file schema, using the CSV header names in the column order of the passengers table.
PASSENGER_FIELDS = (
    "PassengerId bigint, Survived int, Pclass int, Name string, Sex string, Age double, "
    "SibSp int, Parch int, Fare double, Embarked string, Remarks string"
)
OPTIONAL_PASSENGER_FIELDS = ("PassengerId", "Name", "Remarks")


def load_counts(spark: SparkSession, paths: csv.Paths) -> DataFrame:
    """Load daily view counts from CSV files with headers and log the inferred schema.

    ``count`` and ``date`` are accepted as header aliases for ``view_count`` and ``view_date``.
    """
    expected_schema = f"{SCHEMAS['video_counts']}, count int, date date"
    df, inferred_schema = csv.read_with_inferred_schema(spark, paths, expected_schema)
    logger.info(
        "Inferred schema of the view counts: %s", inferred_schema.simpleString()
    )
    return df.withColumnsRenamed({"count": "view_count", "date": "view_date"})


def load_features(spark: SparkSession, paths: csv.Paths) -> DataFrame:
    """Load video features from CSV files with headers and log the inferred schema.

    The language is free text and may span lines. Multiline mode is enabled only when needed,
    because it makes the files non-splittable.
    """
    multiline = csv.has_multiline_records(spark, paths)
    df, inferred_schema = csv.read_with_inferred_schema(
        spark, paths, SCHEMAS["video_features"], multiline
    )
    logger.info(
        "Inferred schema of the video features: %s", inferred_schema.simpleString()
    )
    return df


def load_passengers(spark: SparkSession, paths: csv.Paths) -> DataFrame:
    """Load passenger CSV files, matching columns by name and dropping malformed rows."""
    df = csv.read_well_formed(spark, paths, PASSENGER_FIELDS, OPTIONAL_PASSENGER_FIELDS)
    return df.toDF(*StructType.fromDDL(SCHEMAS["passengers"]).names)
