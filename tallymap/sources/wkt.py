"""Parse well-known text (WKT) columns into geometries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, struct

from tallymap.functions import planar
from tallymap.functions.columns import prevent_inlining, is_finite
from tallymap.functions.geometry import st_geom_from_wkt


def with_geometry(df: DataFrame, column: str = "wkt") -> DataFrame:
    """Replace the WKT column with ``geometry``, which is null for invalid or unsupported WKT."""
    return df.withColumn("geometry", prevent_inlining(st_geom_from_wkt(column))).drop(
        column
    )


def polygons(df: DataFrame, column: str = "wkt") -> DataFrame:
    """Return the polygon and multipolygon rows, replacing the WKT column with ``geometry``."""
    return with_geometry(df, column).filter("geometry.kind != 'POINT'")


def points(df: DataFrame, column: str = "wkt") -> DataFrame:
    """Return the point rows, replacing the WKT column with ``x`` and ``y``."""
    x, y = (
        expr(planar.parse_point_coordinate(column, position)) for position in (1, 2)
    )
    parsed_df = df.select("*", inline(array(struct(x.alias("x"), y.alias("y")))))
    return parsed_df.filter(is_finite("x", "y")).drop(column)
