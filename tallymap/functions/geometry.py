"""Geometry functions for the DataFrame API and Spark SQL.

Arguments are columns, column names or SQL expressions. For containment or distance joins, use
:mod:`tallymap.operators.spatial`: using these as a join condition would compare all row pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr

from tallymap.functions import planar
from tallymap.functions.planar import GEOMETRY_SCHEMA

# Maps each SQL function name to its parameter list and body.
SQL_FUNCTIONS = {
    "ST_Point": ("x double, y double, tag string DEFAULT NULL", planar.point("x", "y")),
    "ST_GeomFromWKT": ("wkt string", planar.from_wkt("wkt")),
    "ST_AsText": (f"shape {GEOMETRY_SCHEMA}", planar.to_wkt("shape")),
    "ST_X": (f"shape {GEOMETRY_SCHEMA}", planar.coordinate("shape", "x")),
    "ST_Y": (f"shape {GEOMETRY_SCHEMA}", planar.coordinate("shape", "y")),
    "ST_Contains": (
        f"area {GEOMETRY_SCHEMA}, spot {GEOMETRY_SCHEMA}",
        planar.contains("area", "spot"),
    ),
    "ST_Distance": (
        f"here {GEOMETRY_SCHEMA}, there {GEOMETRY_SCHEMA}",
        planar.distance("here", "there"),
    ),
    "ST_MakeEnvelope": (
        "xmin double, ymin double, xmax double, ymax double",
        planar.rectangle("xmin", "ymin", "xmax", "ymax"),
    ),
}


def register_sql_functions(spark: SparkSession, *names: str) -> None:
    """Register the named ``ST_`` functions (default: all) in the session. Spark inlines them."""
    for name in names or SQL_FUNCTIONS:
        parameters, body = SQL_FUNCTIONS[name]
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURN {body}"
        )


def st_point(x: Column | str, y: Column | str) -> Column:
    """Build a point from two numeric columns; null unless both are finite."""
    return _call_sql_function("ST_Point", planar.point, x, y)


def st_geom_from_wkt(wkt: Column | str) -> Column:
    """Parse a point, polygon or multipolygon from WKT; null if it is invalid or unsupported."""
    return _call_sql_function("ST_GeomFromWKT", planar.from_wkt, wkt)


def st_as_text(geometry: Column | str) -> Column:
    """Format a geometry as well-known text (WKT) that round-trips exactly."""
    return _call_sql_function("ST_AsText", planar.to_wkt, geometry)


def st_contains(polygon: Column | str, point: Column | str) -> Column:
    """Check whether the point is strictly inside the polygon, excluding boundaries and holes."""
    return _call_sql_function("ST_Contains", planar.contains, polygon, point)


def st_distance(first: Column | str, second: Column | str) -> Column:
    """Return the planar point-to-point or point-to-polygon distance. Two polygons raise an error."""
    return _call_sql_function("ST_Distance", planar.distance, first, second)


def st_envelope_agg(geometry: Column | str) -> Column:
    """Aggregate a group into its bounding box as a closed polygon; null if it has no geometries."""
    if isinstance(geometry, str):
        return expr(planar.envelope_aggregate(geometry))
    bounds = (
        F.min(geometry.xmin),
        F.min(geometry.ymin),
        F.max(geometry.xmax),
        F.max(geometry.ymax),
    )
    return _call_sql_function("ST_MakeEnvelope", planar.rectangle, *bounds)


def _call_sql_function(
    name: str, build_sql: Callable[..., str], *args: Column | str
) -> Column:
    """Inline the SQL if all arguments are strings; otherwise register and call the SQL function."""
    if all(isinstance(arg, str) for arg in args):
        return expr(build_sql(*args))
    register_sql_functions(SparkSession.active(), name)
    return call_function(
        name, *(expr(arg) if isinstance(arg, str) else arg for arg in args)
    )
