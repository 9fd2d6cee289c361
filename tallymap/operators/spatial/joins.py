"""Inner, left, semi and anti joins on geometry columns, built on the grid joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tallymap.functions.columns import quoted
from tallymap.operators.skew import salted_join
from tallymap.operators.spatial.containment import contains_join, polygon_distance_join
from tallymap.operators.spatial.grid import OTHER_XY, XY
from tallymap.operators.spatial.proximity import distance_join
from tallymap.storage import materialize


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    on: tuple[str, str] = ("geometry", "geometry"),
    relation: str | float = "contains",
    how: str = "inner",
) -> DataFrame:
    """Join on the two geometry columns in ``on``, using an equi-join on grid cells.

    ``relation`` is ``"contains"`` (left contains right), ``"within"`` (left is within right) or
    an exclusive maximum distance. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    When the result includes columns from both tables, conflicting right column names get the
    suffix ``_right`` so that the result can be registered as a view.
    """
    left_rows = left.select(struct("*").alias("own"), col(quoted(on[0])).alias("shape"))
    if how == "inner":
        joined = _pairs(left_rows, right, on[1], relation)
    else:
        matches = join_distinct_geometries(left, right, on, relation)
        matches = matches if how == "left" else matches.select("shape_key").distinct()
        keyed = left_rows.withColumn("shape_key", expr(shape_key("shape")))
        joined = salted_join(keyed, matches, ["shape_key"], how)
    left_names = {name.lower() for name in left.columns}
    right_columns = [
        col("other")[name].alias(
            f"{name}_right" if name.lower() in left_names else name
        )
        for name in (right.columns if how in ("inner", "left") else ())
    ]
    return joined.select("own.*", *right_columns)


def join_distinct_geometries(
    left: DataFrame, right: DataFrame, on: tuple[str, str], relation: str | float
) -> DataFrame:
    """Pair the ``shape_key`` of each distinct left geometry with every matching right row.

    The right row is returned as the struct column ``other``.
    """
    shapes = left.select(col(quoted(on[0])).alias("shape")).distinct()
    keyed = materialize(shapes.withColumn("own", expr(shape_key("shape"))), "shapes")
    return _pairs(keyed, right, on[1], relation).toDF("shape_key", "other")


def shape_key(shape: str) -> str:
    """Return SQL that hashes a geometry of any size to a compact 128-bit join key."""
    return f"named_struct('high', xxhash64(0, {shape}), 'low', xxhash64(1, {shape}))"


def _pairs(
    left_rows: DataFrame, right: DataFrame, right_column: str, relation: str | float
) -> DataFrame:
    """Return ``own`` (left) and ``other`` (right) for each geometry pair satisfying ``relation``."""
    right_rows = right.select(
        struct("*").alias("other"), col(quoted(right_column)).alias("shape")
    )
    if relation == "contains":
        parts = [contains_join(left_rows, _extract_points(right_rows), "shape")]
    elif relation == "within":
        parts = [contains_join(right_rows, _extract_points(left_rows), "shape")]
    else:
        parts = [
            distance_join(
                _extract_points(left_rows),
                _extract_points(right_rows, OTHER_XY),
                float(relation),
            )
        ]
        sides = [(left_rows, right_rows), (right_rows, left_rows)]
        polygon_sides = [
            pair
            for pair in sides
            if not pair[0].filter("shape.kind != 'POINT'").isEmpty()
        ]
        if len(polygon_sides) > 1:
            raise ValueError("The distance between two polygons is not supported")
        parts += [
            polygon_distance_join(a, _extract_points(b), float(relation), "shape")
            for a, b in polygon_sides
        ]
    return reduce(DataFrame.union, (part.select("own", "other") for part in parts))


def _extract_points(df: DataFrame, xy_names: tuple[str, str] = XY) -> DataFrame:
    xy = {name: col(f"shape.{axis}min") for name, axis in zip(xy_names, XY)}
    return df.filter("shape.kind = 'POINT'").withColumns(xy).drop("shape")
