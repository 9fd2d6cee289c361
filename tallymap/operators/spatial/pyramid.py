"""A hierarchical bounding-box index over a table of sites, traversed with one join per level.

Boxes are pruned at each level, so the work per point depends on the number of sites around its
nearest one, not on their total count, distance or density.
Sites are distinct positions ``other_x, other_y``; query points have ``x, y``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    shiftright,
)

from tallymap.functions import planar
from tallymap.operators.skew import salted_join, choose_partition_count
from tallymap.operators.spatial.grid import (
    CELL_COLUMNS,
    DISTANCE,
    XY,
    double,
    with_cell,
)
from tallymap.storage import materialize

MAX_SITES_PER_LEAF = 128
MAX_BROADCAST_ROWS = 500_000

# Each level splits a box 2**3 ways per axis. Double precision limits the maximum depth.
_LEVEL_BITS = 3
_MAX_DEPTH = 17
_POINTS_PER_PART = 10_000

# At each level, a point expands to roughly a hundred candidate boxes that have to be sorted.
_POINTS_PER_TASK = 20_000

_BOX_CELL_COLUMNS = ("_box.column AS _cell_x", "_box.row AS _cell_y")

_DISTANCE_LOWER_BOUND = planar.distance_to_bbox("_box", *XY)
_NEAR_X, _NEAR_Y = (
    f"least(abs({a} - _box.{a}min), abs({a} - _box.{a}max))" for a in XY
)
_FAR_X, _FAR_Y = (
    f"greatest(abs({a} - _box.{a}min), abs({a} - _box.{a}max))" for a in XY
)

# Every edge of a box touches a site, so some site is no farther than the nearest edge's far end.
_DISTANCE_UPPER_BOUND = (
    f"least({planar.length(_NEAR_X, _FAR_Y)}, {planar.length(_FAR_X, _NEAR_Y)})"
)


@dataclass(frozen=True)
class PyramidIndex:
    """Bounding-box layers from the top down, followed by the sites, all keyed by parent cell."""

    layers: Sequence[DataFrame]
    sizes: Sequence[int]

    @classmethod
    def build(cls, sites: DataFrame, leaf_size: float) -> PyramidIndex:
        """Build the index down to about ``leaf_size``, or deeper while any leaf has too many sites.

        ``sites`` is read several times and should be materialized.
        """
        xmin, ymin, extent = sites.selectExpr(
            "coalesce(min(other_x), 0)",
            "coalesce(min(other_y), 0)",
            "greatest(max(other_x) - min(other_x), max(other_y) - min(other_y))",
        ).first()
        extent = extent or leaf_size
        relative_xy = (f"(other_x - {double(xmin)})", f"(other_y - {double(ymin)})")
        depth = min(
            max(1, round(math.log2(extent / leaf_size) / _LEVEL_BITS)), _MAX_DEPTH
        )
        while True:
            leaves = with_cell(sites, extent / 2 ** (_LEVEL_BITS * depth), relative_xy)
            boxes = materialize(_build_ancestor_boxes(leaves, depth), "boxes")
            site_count = col("_box.n_sites")
            level_stats = boxes.groupBy("_level").agg(
                count("*"), F.sum(site_count), F.max(site_count)
            )
            levels, n_boxes, n_sites, max_sites = zip(
                *sorted(level_stats.collect()) or [(1, 0, 0, 0)]
            )
            if max_sites[-1] <= MAX_SITES_PER_LEAF or depth == _MAX_DEPTH:
                layers = [boxes.filter(f"_level = {level}") for level in levels]
                return cls([*layers, leaves], [*n_boxes, n_sites[-1]])
            extra_levels = math.log2(max_sites[-1] / MAX_SITES_PER_LEAF) / (
                2 * _LEVEL_BITS
            )
            depth = min(depth + math.ceil(extra_levels), _MAX_DEPTH)

    @property
    def n_sites(self) -> int:
        """The number of indexed sites."""
        return self.sizes[-1]

    def around_nearest(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Join each point to a small set of candidates that includes all of its nearest sites.

        The ``_reach`` column is an upper bound on a point's search distance, or null if unknown.
        """
        upper_bound = expr(f"least(_reach, {_DISTANCE_UPPER_BOUND})")
        min_upper_bound = F.min(upper_bound).over(Window.partitionBy(*keys))
        n_partitions = choose_partition_count(points, _POINTS_PER_TASK)
        frontier = points.repartition(n_partitions, *keys)
        for level in range(len(self.layers) - 1):
            frontier = (
                self._step_down(frontier, level)
                .filter(f"_reach IS NULL OR {_DISTANCE_LOWER_BOUND} <= _reach")
                .repartition(n_partitions, *keys)
                .withColumn("_reach", min_upper_bound)
                .filter(f"{_DISTANCE_LOWER_BOUND} <= _reach")
                .selectExpr(*points.columns, *_BOX_CELL_COLUMNS)
            )
        return self._step_down(frontier, -1).filter(f"{DISTANCE} <= _reach")

    def _step_down(self, frontier: DataFrame, level: int) -> DataFrame:
        """Join each frontier row to its cell's children in the given layer."""
        layer = self.layers[level]
        if level == 0:
            # The top level has at most nine boxes per axis.
            with_top_boxes = frontier.withColumn(
                "_top", layer.agg(collect_list("_box")).scalar()
            )
            return with_top_boxes.withColumn("_box", explode("_top"))
        if self.sizes[level] <= MAX_BROADCAST_ROWS:
            return frontier.join(broadcast(layer), list(CELL_COLUMNS))
        materialized = materialize(frontier, "frontier")
        return salted_join(
            materialized,
            layer,
            CELL_COLUMNS,
            spread_by=XY,
            rows_per_part=_POINTS_PER_PART,
        )


def _build_ancestor_boxes(leaves: DataFrame, depth: int) -> DataFrame:
    box_sql = """struct(_cell_x AS column, _cell_y AS row, count(*) AS n_sites,
        min(other_x) AS xmin, min(other_y) AS ymin, max(other_x) AS xmax, max(other_y) AS ymax)"""
    shift_bits = f"{_LEVEL_BITS} * ({depth} - _level)"
    return (
        leaves.withColumn("_level", expr(f"explode(sequence(1, {depth}))"))
        .withColumns(
            {name: expr(f"shiftright({name}, {shift_bits})") for name in CELL_COLUMNS}
        )
        .groupBy("_level", *CELL_COLUMNS)
        .agg(expr(box_sql).alias("_box"))
        .withColumns({name: shiftright(name, _LEVEL_BITS) for name in CELL_COLUMNS})
    )
