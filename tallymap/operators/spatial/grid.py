"""Square grid cells used as equi-join keys for proximity joins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymap.functions import planar

CELL_COLUMNS = ("_cell_x", "_cell_y")
XY = ("x", "y")
OTHER_XY = ("other_x", "other_y")

# SQL expressions over a pair of points in the same row.
DISTANCE = planar.length("x - other_x", "y - other_y")
POSITIONS_DIFFER = "(x != other_x OR y != other_y)"


def checked_radius(radius: float) -> float:
    """Validate that the radius is positive and finite, and return it as a float."""
    if not 0 < radius < math.inf:
        raise ValueError(f"The radius must be positive and finite, not {radius}")
    return float(radius)


def with_cell(
    points: DataFrame, cell_size: float | str, xy: tuple[str, str] = XY
) -> DataFrame:
    """Add each point's grid cell columns. ``cell_size`` is a number or a SQL expression."""
    return points.withColumns(
        {
            name: expr(f"floor({axis} / {double(cell_size)})")
            for name, axis in zip(CELL_COLUMNS, xy)
        }
    )


def explode_to_nearby_cells(
    points: DataFrame,
    radius: float | str,
    cell_size: float | str,
    xy: tuple[str, str] = XY,
) -> DataFrame:
    """Replicate each point to every cell that could contain a point within ``radius`` of it.

    Floating-point rounding is monotonic, so the cells of the two bounds enclose all the others.
    """
    for name, axis in zip(CELL_COLUMNS, xy):
        bounds = (
            f"floor(({axis} {sign} {double(radius)}) / {double(cell_size)})"
            for sign in "-+"
        )
        points = points.withColumn(
            name, expr(f"explode(sequence({', '.join(bounds)}))")
        )
    return points


def double(value: float | str) -> str:
    """Format a number as an exact SQL double, or parenthesize a SQL expression."""
    return f"({value})" if isinstance(value, str) else f"double('{float(value)!r}')"
