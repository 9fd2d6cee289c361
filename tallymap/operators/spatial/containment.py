"""Point-in-polygon joins implemented as equi-joins on grid cells.

Each polygon is split into one fragment per cell it intersects. A fragment stores only the edges
near its cell, so the cost of testing a point is independent of the rest of the polygon, and fully
interior cells store no edges. Each point lies in one cell, so there are no duplicate pairs.

Cells are about as wide as the median polygon. Much wider polygons use a coarser grid to bound
their fragment count. All cell sizes are powers of two, which keeps cell boundaries exact.

For distance joins, fragments also cover a margin around the polygon, and each stores the edges
within that margin of its cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, struct

from tallymap.functions import planar
from tallymap.functions.columns import prevent_inlining, quoted
from tallymap.operators.skew import SaltingPlan, two_sided_salted_join
from tallymap.operators.spatial.grid import CELL_COLUMNS, XY, double, with_cell
from tallymap.storage import materialize

# No polygon is more than 2**6 cells wide, and each grid is 2**3 times coarser than the last.
_MAX_SPAN_BITS = 6
_GRID_STEP_BITS = 3
_POINTS_PER_PART = 25_000
_PIECES_PER_PART = 1_000

_FRAGMENT_JOIN_KEY = ("_cell_size", *CELL_COLUMNS)
_FRAGMENT_GEOMETRY_COLUMNS = ("_box", "_edges", "_exits", "_beyond", "_in_margin")
_LEFT, _BOTTOM = (f"{cell_index} * _cell_size" for cell_index in CELL_COLUMNS)
_RIGHT, _TOP = (f"({cell_index} + 1) * _cell_size" for cell_index in CELL_COLUMNS)


class _Grid(NamedTuple):
    """A grid level: its cell size, and its polygons' maximum log2 width and bounding box."""

    cell_size: float
    max_width_bits: int
    box: tuple[float, float, float, float]


@dataclass(frozen=True)
class PolygonIndex:
    """A spatial index of polygon fragments by grid cell, for joining with any table of points."""

    pieces: DataFrame
    grids: Sequence[_Grid]
    salting: SaltingPlan

    @classmethod
    def build(
        cls, polygons: DataFrame, geometry: str = "geometry", margin: float = 0
    ) -> PolygonIndex:
        """Index the polygons in a geometry column. The table is scanned three times."""
        geom = f"({geometry})"
        offsets = {"min": double(-margin), "max": double(margin)}
        bbox = (
            f"{geom}.{axis}{bound} + {offsets[bound]} AS {axis}{bound}"
            for bound in offsets
            for axis in XY
        )
        polygons = polygons.filter(f"{geom}.kind != 'POINT'")
        polygons = polygons.withColumn("_box", struct(*map(expr, bbox)))
        grids = _choose_grids(polygons, "_box")
        cells_df = _explode_to_covering_cells(polygons, geom, grids, margin)
        salting = SaltingPlan.measure(cells_df, _FRAGMENT_JOIN_KEY, _PIECES_PER_PART)
        fragments_df = (
            cells_df.selectExpr("*", f"inline(array({_cell_fragment_sql('_strip')}))")
            .filter(f"size(_edges) + size(_in_margin) > 0 OR _beyond = {planar.INSIDE}")
            .drop("_strip")
        )
        # Prevent a broadcast: Spark cannot estimate the size of unmaterialized fragments.
        return cls(fragments_df.hint("merge"), grids, salting)

    def stored(self, *columns: str) -> PolygonIndex:
        """Return a materialized copy of the index for reuse, with only these polygon columns."""
        fragments_df = self.pieces.select(
            *columns, *_FRAGMENT_JOIN_KEY, *_FRAGMENT_GEOMETRY_COLUMNS
        )
        return replace(self, pieces=materialize(fragments_df, "polygon-pieces"))

    def locate(
        self, points: DataFrame, xy: tuple[str, str] = XY, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join polygons to the points they cover, flagging points on a ring as ``on_boundary``.

        The two tables must not share column names. Cells with very many points or polygons are
        salted across tasks; ``spread_by`` may name a key of the points to derive the salt from.
        """
        candidates_df, columns = self._candidates(points, xy, spread_by)
        matched_df = candidates_df.filter(f"_location != {planar.OUTSIDE}")
        return matched_df.selectExpr(
            *columns, f"_location = {planar.ON_BOUNDARY} AS on_boundary"
        )

    def measure(
        self, points: DataFrame, xy: tuple[str, str] = XY, spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`locate`, but return each candidate's ``distance``, exact within the margin."""
        candidates_df, columns = self._candidates(points, xy, spread_by)
        edge_distance = planar.distance_to_edges("_in_margin", *xy)
        distance = prevent_inlining(
            expr(f"IF(_location = {planar.OUTSIDE}, {edge_distance}, 0D)")
        )
        return candidates_df.select(*columns, distance.alias("distance"))

    def _candidates(
        self, points: DataFrame, xy: tuple[str, str], spread_by: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return same-cell point-fragment pairs with ``_location``, and both sides' columns."""
        x, y = xy
        cell_sizes = ", ".join(
            f"IF({_in_box(xy, *grid.box)}, {double(grid.cell_size)}, NULL)"
            for grid in self.grids
        )
        exploded_df = points.withColumn(
            "_cell_size", expr(f"explode(array({cell_sizes}))")
        )
        point_cells_df = with_cell(
            exploded_df.filter("_cell_size IS NOT NULL"), "_cell_size", xy
        )
        point_salting = SaltingPlan.measure(
            point_cells_df, _FRAGMENT_JOIN_KEY, _POINTS_PER_PART
        )
        candidates_df = two_sided_salted_join(
            point_cells_df, point_salting, self.pieces, self.salting, spread_by
        )
        initial_location = f"aggregate(_exits, _beyond, (_side, _exit) -> IF(_exit <= {y}, -_side, _side))"
        location = prevent_inlining(
            expr(planar.locate_point("_edges", x, y, initial_location))
        )
        columns = (
            self.pieces.drop(*_FRAGMENT_JOIN_KEY, *_FRAGMENT_GEOMETRY_COLUMNS).columns
            + points.columns
        )
        in_bbox_df = candidates_df.filter(
            _in_box(xy, "_box.xmin", "_box.ymin", "_box.xmax", "_box.ymax")
        )
        return in_bbox_df.withColumn("_location", location), [
            quoted(name) for name in columns
        ]


def contains_join(
    polygons: DataFrame,
    points: DataFrame,
    geometry: str = "geometry",
    xy: tuple[str, str] = XY,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join each polygon to the points strictly inside it, excluding boundaries and holes."""
    located_df = PolygonIndex.build(polygons, geometry).locate(points, xy, spread_by)
    return located_df.filter("NOT on_boundary").drop("on_boundary")


def polygon_distance_join(
    polygons: DataFrame,
    points: DataFrame,
    radius: float,
    geometry: str = "geometry",
    xy: tuple[str, str] = XY,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per polygon-point pair strictly closer than ``radius``, with its ``distance``.

    The distance is 0 inside the polygon and on its rings; otherwise it is to the nearest edge.
    """
    if not math.isfinite(radius):
        raise ValueError(f"The radius must be finite, not {radius}")
    index = PolygonIndex.build(polygons, geometry, max(radius, 0))
    return index.measure(points, xy, spread_by).filter(col("distance") < radius)


def _in_box(xy: tuple[str, str], *bbox: float | str) -> str:
    (x, y), (xmin, ymin, xmax, ymax) = xy, map(double, bbox)
    return f"{x} >= {xmin} AND {x} <= {xmax} AND {y} >= {ymin} AND {y} <= {ymax}"


def _log2_width(bbox: str) -> str:
    """Return SQL for the ceiling of a polygon's log2 width, clamped to keep cell indices exact."""
    width = f"""greatest({bbox}.xmax - {bbox}.xmin, {bbox}.ymax - {bbox}.ymin,
        abs({bbox}.xmin) * 1e-12, abs({bbox}.ymin) * 1e-12, 1e-300)"""
    return f"least(ceil(log2({width})), 1020)"


def _choose_grids(polygons: DataFrame, bbox: str) -> list[_Grid]:
    """Derive the grids from a histogram of widths, which has one row per binary exponent."""
    bounds = (
        f"{bound}({bbox}.{axis}{bound})" for bound in ("min", "max") for axis in XY
    )
    by_width = polygons.groupBy(expr(_log2_width(bbox)).alias("bits"))
    width_bins = sorted(
        by_width.agg(count("*").alias("n"), *map(expr, bounds)).collect()
    )
    if not width_bins:
        return [_Grid(1.0, 0, (0.0, 0.0, 0.0, 0.0))]
    cumulative_counts = list(accumulate(row.n for row in width_bins))
    median_bits = next(
        row.bits
        for row, n in zip(width_bins, cumulative_counts)
        if 2 * n >= cumulative_counts[-1]
    )

    def get_cell_size_bits(row) -> int:
        excess = max(0, row.bits - median_bits - _MAX_SPAN_BITS)
        return median_bits + math.ceil(excess / _GRID_STEP_BITS) * _GRID_STEP_BITS

    grids = []
    for size_bits, grid_bins in groupby(width_bins, get_cell_size_bits):
        bits, _, xmin, ymin, xmax, ymax = zip(*grid_bins)
        grids.append(
            _Grid(
                2.0**size_bits, max(bits), (min(xmin), min(ymin), max(xmax), max(ymax))
            )
        )
    return grids


def _explode_to_covering_cells(
    polygons: DataFrame, geom: str, grids: Sequence[_Grid], margin: float
) -> DataFrame:
    """Explode polygons to their bounding box cells, with each grid row's edges as ``_strip``."""

    def explode_cells_sql(axis: str) -> str:
        bounds = (f"floor(_box.{axis}{bound} / _cell_size)" for bound in ("min", "max"))
        return f"explode(sequence({', '.join(bounds)}))"

    def filter_within_margin(edges: str, axis: str, low: str, high: str) -> Column:
        endpoints = f"(_e.{axis}1, _e.{axis}2)"
        margin_sql = double(margin)
        is_within_margin = f"greatest{endpoints} + {margin_sql} >= {low} AND least{endpoints} - {margin_sql} <= {high}"
        return expr(
            f"filter({edges}, _e -> {is_within_margin})"
            if margin
            else f"slice({edges}, 1, 0)"
        )

    width_bits = _log2_width("_box")
    size_cases = (
        f"WHEN {width_bits} <= {g.max_width_bits} THEN {double(g.cell_size)}"
        for g in grids
    )
    row_edges = f"filter(_outline, _e -> _e.y2 >= {_BOTTOM} AND _e.y1 < {_TOP})"
    return (
        polygons.withColumn("_cell_size", expr(f"CASE {' '.join(size_cases)} END"))
        .withColumn("_outline", expr(planar.edges(f"flatten({geom}.polygons)")))
        .withColumn("_cell_y", expr(explode_cells_sql("y")))
        .withColumn("_strip", expr(row_edges))
        .withColumn("_in_margin", filter_within_margin("_outline", "y", _BOTTOM, _TOP))
        .withColumn("_cell_x", expr(explode_cells_sql("x")))
        .withColumn(
            "_in_margin", filter_within_margin("_in_margin", "x", _LEFT, _RIGHT)
        )
        .drop("_outline")
    )


def _cell_fragment_sql(row_edges: str) -> str:
    """Return SQL that builds a cell's ray-casting fragment from the edges in its grid row.

    A ray cast to the right crosses the fragment's ``_edges``, then edges entirely to the right of
    the cell. Those are pre-aggregated: ``_beyond`` is their crossing parity at the cell's bottom,
    and it flips at each y value in ``_exits``, where a chain of them ends by entering the cell.
    """
    cell_edges = f"""filter({row_edges},
        _e -> greatest(_e.x1, _e.x2) >= {_LEFT} AND least(_e.x1, _e.x2) <= {_RIGHT})"""
    right_endpoint_y = (
        f"CASE WHEN _e.x1 > {_RIGHT} THEN _e.y1 WHEN _e.x2 > {_RIGHT} THEN _e.y2 END"
    )
    exit_ys = f"filter(transform(_near, _e -> {right_endpoint_y}), _height -> _height > {_BOTTOM})"
    crosses_ray = (
        f"least(_e.x1, _e.x2) > {_RIGHT} AND _e.y1 <= {_BOTTOM} AND _e.y2 > {_BOTTOM}"
    )
    parity = f"aggregate({row_edges}, {planar.OUTSIDE}, (_side, _e) -> IF({crosses_ray}, -_side, _side))"
    fragment = (
        f"named_struct('_edges', _near, '_exits', {exit_ys}, '_beyond', {parity})"
    )
    return planar.let("_near", cell_edges, fragment)
