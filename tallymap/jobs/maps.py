"""Spatial jobs over shapefiles and CSV point files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from tallymap.functions.geometry import st_as_text, st_envelope_agg, st_point
from tallymap.jobs.output import JobOutput
from tallymap.operators.spatial.containment import contains_join
from tallymap.operators.spatial.proximity import distance_join
from tallymap.session import run_concurrently
from tallymap.sources import csv, shapefile
from tallymap.sources.shapefile_layout import POLYGON_SHAPE_TYPES
from tallymap.storage import materialize

# Shapefile attributes used in the polygon summary, with their data types.
SURVEY_FIELDS = {
    "NAME": "string",
    "CODE": "int",
    "HEIGHT": "double",
    "SURVEYED": "date",
    "ACTIVE": "boolean",
}


def points_in_polygons(
    spark: SparkSession,
    polygon_folder: str | DataFrame,
    point_folder: str | DataFrame,
    output_folder: str | None = None,
) -> JobOutput:
    """Join shapefile polygons to the shapefile points strictly inside them.

    Each folder is a path or a DataFrame of files with ``file_path`` and ``file_bytes``. Registers
    the temp views ``shapefile_polygons`` and ``shapefile_points``, with all shape attributes and
    a ``wkt`` column. Writes the ``pairs`` table and the ``pair_count`` report.
    """
    output = JobOutput(spark, "points-in-polygons", output_folder)
    polygons, points = _load_shapefiles(spark, polygon_folder, point_folder)
    return _add_pair_outputs(output, _join_points_to_polygons(polygons, points))


def summarise_polygons(
    spark: SparkSession,
    polygon_folder: str | DataFrame,
    point_folder: str | DataFrame,
    output_folder: str | None = None,
) -> JobOutput:
    """Aggregate the shapefile points inside each shapefile polygon.

    Inputs and views are the same as for :func:`points_in_polygons`. The ``polygons`` table has each
    polygon's NAME and CODE, its total and ACTIVE point counts, and the points' latest SURVEYED date
    and maximum HEIGHT, with the NAME of the first point at that height. Missing attributes are null.
    """
    output = JobOutput(spark, "polygon-summaries", output_folder)
    shapes = _load_shapefiles(spark, polygon_folder, point_folder)
    polygons, points = map(_with_survey_fields, shapes)
    height_sort_key = (
        "IF(isnull(HEIGHT), NULL, struct(-HEIGHT, point_file, point_no, NAME))"
    )
    point_stats = (
        _join_points_to_polygons(polygons, points, *SURVEY_FIELDS)
        .groupBy("polygon_file", "polygon_no")
        .agg(
            count("*").alias("n_points"),
            count_if("ACTIVE").alias("n_active"),
            F.max("SURVEYED").alias("last_surveyed"),
            F.max("HEIGHT").alias("max_height"),
            expr(f"min({height_sort_key}).NAME AS highest_name"),
        )
    )
    polygon_attrs = polygons.filter(
        col("shape_type").isin(*POLYGON_SHAPE_TYPES)
    ).selectExpr(
        "file_path AS polygon_file",
        "record_no AS polygon_no",
        "NAME AS polygon_name",
        "CODE AS code",
    )
    summaries = polygon_attrs.join(point_stats, ["polygon_file", "polygon_no"], "left")
    output.add_table("polygons", summaries.fillna(0, ["n_points", "n_active"]))
    return output


def close_points(
    spark: SparkSession,
    first_folder: csv.Paths,
    second_folder: csv.Paths,
    radius: float = 2.0,
    output_folder: str | None = None,
) -> JobOutput:
    """Join points less than ``radius`` apart from two folders of headerless CSV files.

    In a self-join, every point matches itself and other pairs appear in both orders. Registers
    the temp views ``first_points`` and ``second_points``. Writes the ``pairs`` table and the
    ``pair_count`` report.
    """
    output = JobOutput(spark, "close-points", output_folder)

    def load_points(folder: csv.Paths) -> DataFrame:
        points = csv.read_points(spark, folder)
        return materialize(
            points.withColumn("row_id", monotonically_increasing_id()), "points"
        )

    first_points = load_points(first_folder)
    second_points = (
        first_points if second_folder == first_folder else load_points(second_folder)
    )
    pairs = distance_join(
        _register_points_view(first_points, "first_points").selectExpr(
            "x AS x1", "y AS y1", "row_id"
        ),
        _register_points_view(second_points, "second_points").selectExpr(
            "x AS x2", "y AS y2"
        ),
        radius,
        ("x1", "y1"),
        ("x2", "y2"),
        spread_by=["row_id"],
    )
    return _add_pair_outputs(output, pairs.drop("row_id"))


def point_envelope(
    spark: SparkSession, point_folder: csv.Paths, output_folder: str | None = None
) -> JobOutput:
    """Compute the bounding box of all points in a folder of headerless CSV files.

    Registers the temp view ``csv_points``. The ``envelope`` report lists the five vertices of the
    closed ring, clockwise from the lower left corner, and is empty if there are no points.
    """
    ring = (
        _register_points_view(csv.read_points(spark, point_folder), "csv_points")
        .agg(st_envelope_agg("geometry").alias("box"))
        .selectExpr("posexplode(box.polygons[0][0]) AS (position, vertex)")
        .selectExpr("position + 1 AS vertex_no", "vertex.x", "vertex.y")
    )
    output = JobOutput(spark, "point-envelope", output_folder)
    output.add_reports(envelope=ring)
    return output


def _load_shapefiles(
    spark: SparkSession, polygon_folder: str | DataFrame, point_folder: str | DataFrame
) -> list[DataFrame]:
    def load_shapes(folder: str | DataFrame, view_name: str) -> DataFrame:
        files = (
            shapefile.read_files(spark, folder) if isinstance(folder, str) else folder
        )
        shapes = materialize(shapefile.read_shapes(files), "shapes")
        shapes.withColumn("wkt", st_as_text("geometry")).createOrReplaceTempView(
            view_name
        )
        return shapes

    return run_concurrently(
        spark,
        lambda: load_shapes(polygon_folder, "shapefile_polygons"),
        lambda: load_shapes(point_folder, "shapefile_points"),
    )


def _with_survey_fields(shapes: DataFrame) -> DataFrame:
    existing_cols = {name.upper() for name in shapes.columns}
    return shapes.withColumns(
        {
            name: (col(name) if name in existing_cols else lit(None))
            .cast("string")
            .try_cast(dtype)
            for name, dtype in SURVEY_FIELDS.items()
        }
    )


def _join_points_to_polygons(
    polygons: DataFrame, points: DataFrame, *point_columns: str
) -> DataFrame:
    return contains_join(
        polygons.selectExpr(
            "file_path AS polygon_file", "record_no AS polygon_no", "geometry"
        ),
        points.filter("geometry.kind = 'POINT'").selectExpr(
            "file_path AS point_file",
            "record_no AS point_no",
            "geometry.xmin AS x",
            "geometry.ymin AS y",
            *point_columns,
        ),
        spread_by=["point_file", "point_no"],
    ).drop("geometry")


def _register_points_view(points: DataFrame, view_name: str) -> DataFrame:
    shapes = points.withColumn("geometry", st_point("x", "y"))
    shapes.createOrReplaceTempView(view_name)
    return shapes


def _add_pair_outputs(output: JobOutput, pairs: DataFrame) -> JobOutput:
    stored_pairs = output.add_table("pairs", pairs)
    output.add_reports(pair_count=stored_pairs.agg(count("*").alias("n_pairs")))
    return output
