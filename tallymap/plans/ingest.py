"""Load and validate raw input data: CSV lines, well-known text (WKT) and shapefiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymap.functions.geometry import st_as_text
from tallymap.operators.skew import ensure_parallelism
from tallymap.sources import csv, shapefile, wkt
from tallymap.sources.tables import SCHEMAS, read_table
from tallymap.storage import new_output_path, write_table

# Shapefile attributes as (source field name, output column name, data type).
SHAPE_ATTRIBUTES = (
    ("NAME", "shape_name", "string"),
    ("CODE", "code", "int"),
    ("HEIGHT", "height", "double"),
    ("SURVEYED", "surveyed", "date"),
    ("ACTIVE", "active", "boolean"),
)

_BOUNDS = ("geometry.xmin", "geometry.ymin", "geometry.xmax", "geometry.ymax")
_IS_POINT = "geometry.kind = 'POINT'"
_N_VERTICES = (
    f"IF({_IS_POINT}, 1, array_size(flatten(flatten(geometry.polygons)))) AS n_vertices"
)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per passenger file, to find where bad values force numbers to strings."""
    return csv.infer_types_per_file(_read_lines(spark, data_dir, "passenger_lines"))


def passenger_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the passenger files into one typed DataFrame, dropping headers and malformed lines."""
    validated = csv.validate_lines(
        _read_lines(spark, data_dir, "passenger_lines"), SCHEMAS["passengers"]
    )
    return validated.filter("reason IS NULL").select("record.*")


def passenger_csv_rejects(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Write rejected lines and their rejection reasons to a new ``quarantine`` table for repair."""
    validated = csv.validate_lines(
        _read_lines(spark, data_dir, "passenger_lines"), SCHEMAS["passengers"]
    )
    rejects = validated.filter("reason IS NOT NULL").drop("record")
    return write_table(rejects, quarantine or new_output_path(spark, "quarantine"))


def point_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exact coordinates from every line of the point files, flagging lines that have both."""
    return csv.with_coordinates(_read_lines(spark, data_dir, "point_lines")).selectExpr(
        "line_id", "x", "y", "x IS NOT NULL AND y IS NOT NULL AS is_point"
    )


def wkt_geometry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometry type, structure and bounding box of every zone and landmark.

    ``kind`` is ``INVALID`` if the WKT cannot be parsed.
    """

    def read_wkt(table: str, id_column: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return df.select(
            lit(table).alias("source_table"), col(id_column).alias("shape_id"), "wkt"
        )

    combined = read_wkt("map_zones", "zone_id").union(
        read_wkt("landmarks", "landmark_id")
    )
    shapes = ensure_parallelism(combined, "shape_id")
    return wkt.with_geometry(shapes).selectExpr(
        "source_table",
        "shape_id",
        "coalesce(geometry.kind, 'INVALID') AS kind",
        "IF(geometry.kind = 'POINT', 0, array_size(geometry.polygons)) AS n_polygons",
        f"IF({_IS_POINT}, 0, array_size(flatten(geometry.polygons))) - n_polygons AS n_holes",
        _N_VERTICES,
        *_BOUNDS,
    )


def shapefile_load(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write all shapes with geometry and typed attributes to a new table, and summarise them."""
    field_types = {field: type_name for field, _, type_name in SHAPE_ATTRIBUTES}
    column_names = {field: name for field, name, _ in SHAPE_ATTRIBUTES}
    shapes = shapefile.read_shapes(
        read_table(spark, data_dir, "shape_files"), field_types
    )
    stored = write_table(
        shapes.withColumnsRenamed(column_names),
        output_path or new_output_path(spark, "shapes"),
    )
    return stored.selectExpr(
        "file_path",
        "record_no",
        "geometry.kind",
        _N_VERTICES,
        *_BOUNDS,
        *column_names.values(),
    )


def shapefile_to_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every shape to WKT, listing each hole after its enclosing shell."""
    shapes = shapefile.read_shapes(
        read_table(spark, data_dir, "shape_files"), attributes={}
    )
    wkt_shapes = shapes.filter("geometry IS NOT NULL").withColumn(
        "wkt", st_as_text("geometry")
    )
    return wkt_shapes.select(
        "file_path", "record_no", "geometry.kind", "n_shells", "n_holes", "wkt"
    )


def shapefile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts and any missing, truncated or invalid files for each shapefile."""
    return shapefile.audit_files(read_table(spark, data_dir, "shape_files"))


def _read_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, table), "line_id")
