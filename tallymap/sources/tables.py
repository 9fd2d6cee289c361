"""Schemas and reader for the Parquet tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"

SCHEMAS = {
    "video_counts": "video_id bigint, view_count int, view_date date, received_at timestamp",
    "video_features": (
        "video_id bigint, video_length int, video_language string, video_upload_date date, "
        "video_quality string"
    ),
    "video_ratings": "user_id bigint, video_id bigint, rating int, rated_at timestamp",
    "passengers": (
        "passenger_id bigint, survived int, pclass int, full_name string, sex string, age double, "
        "sibsp int, parch int, fare double, embarked string, remarks string"
    ),
    "passenger_lines": _LINES_SCHEMA,
    "map_points": "point_id bigint, x double, y double, point_tag string, recorded_at timestamp",
    "crowd_points": "point_id bigint, x double, y double",
    "point_lines": _LINES_SCHEMA,
    "map_zones": "zone_id bigint, zone_name string, layer string, wkt string",
    "landmarks": "landmark_id bigint, landmark_name string, wkt string",
    "shape_files": "file_path string, file_bytes binary",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
