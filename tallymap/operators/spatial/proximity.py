"""Distance joins implemented as equi-joins on grid cells."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from tallymap.functions import planar
from tallymap.functions.columns import is_finite
from tallymap.operators.skew import SaltingPlan, two_sided_salted_join
from tallymap.operators.spatial.grid import (
    CELL_COLUMNS,
    OTHER_XY,
    XY,
    explode_to_nearby_cells,
    with_cell,
)
from tallymap.session import run_concurrently

MAX_BROADCAST_ROWS = 100_000

# Work per cell is quadratic in its points, so the salting threshold is much lower than for a lookup.
_POINTS_PER_PART = 1_000


def distance_join(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    left_xy: tuple[str, str] = XY,
    right_xy: tuple[str, str] = OTHER_XY,
    spread_by: Sequence[str] = (),
    n_right_rows: int | None = None,
) -> DataFrame:
    """Return each pair of rows strictly closer than ``radius`` exactly once, with its ``distance``.

    Each left row maps to one cell and each right row is replicated to the four cells in range, so
    pass the larger table as ``left``. The tables must not share column names, and rows without
    finite coordinates never match. Cells that are skewed on either side are salted, optionally by
    a key of ``left`` given in ``spread_by``. If ``n_right_rows`` is provided and small enough, the
    right table is broadcast and only the hot cells of the left table are shuffled.
    """
    if not math.isfinite(radius):
        raise ValueError(f"The radius must be finite, not {radius}")
    grid_radius = radius if radius > 0 else 1.0
    left_cells = with_cell(left.filter(is_finite(*left_xy)), 2 * grid_radius, left_xy)
    right_cells = explode_to_nearby_cells(
        right.filter(is_finite(*right_xy)), grid_radius, 2 * grid_radius, right_xy
    )
    if n_right_rows is not None and n_right_rows <= MAX_BROADCAST_ROWS:
        salting = SaltingPlan.measure(left_cells, CELL_COLUMNS, _POINTS_PER_PART)
        salted = salting.split(salting.hot_rows(left_cells), spread_by)
        n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = salted.repartition(n_partitions, *salting.salted_keys).drop(
            salting.salt
        )
        candidates = (
            salting.other_rows(left_cells)
            .union(repartitioned)
            .join(broadcast(right_cells), list(CELL_COLUMNS))
        )
    else:
        left_salting, right_salting = run_concurrently(
            left.sparkSession,
            lambda: SaltingPlan.measure(left_cells, CELL_COLUMNS, _POINTS_PER_PART),
            lambda: SaltingPlan.measure(right_cells, CELL_COLUMNS, _POINTS_PER_PART),
        )
        # Spark's size estimate ignores the replication, so hint a sort-merge join to avoid a broadcast.
        candidates = two_sided_salted_join(
            left_cells,
            left_salting,
            right_cells.hint("merge"),
            right_salting,
            spread_by,
        )
    distance = planar.length(
        *(f"double({a}) - double({b})" for a, b in zip(left_xy, right_xy))
    )
    with_distance = candidates.withColumn("distance", expr(distance))
    return with_distance.filter(col("distance") < radius).drop(*CELL_COLUMNS)


def positions(points: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate finite points by ``x, y``, counting the rows at each position as ``copies``."""
    return (
        points.filter(is_finite(*XY))
        .groupBy(*XY)
        .agg(count("*").alias("copies"), *extra_aggs)
    )
