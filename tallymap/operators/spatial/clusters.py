"""Exact single-linkage clustering of points with a distance threshold.

The problem is reduced in three stages. Points are grouped into grid cells small enough that all
points in a cell are connected. Connected cells in the same task are merged into local components
(the ``patch`` column). Only their overlaps go through the global connected-components step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, xxhash64

from tallymap.functions import planar
from tallymap.functions.columns import is_finite
from tallymap.functions.splits import uniform
from tallymap.operators.graphs import connected_components, local_connected_components
from tallymap.operators.skew import SaltingPlan, salted_join
from tallymap.operators.spatial.grid import (
    DISTANCE,
    OTHER_XY,
    XY,
    checked_radius,
    double,
)
from tallymap.operators.spatial.proximity import distance_join, positions
from tallymap.storage import materialize

# Cells with more distinct positions than this are dense, and are first sampled to about this size.
MAX_POSITIONS_PER_CELL = 100

_CELLS_PER_TILE_SIDE = 128
_BATCHES_PER_LOCAL_MERGE = 20

_CORNER_COLUMNS = ["corner_x", "corner_y"]
_OTHER_CORNER_COLUMNS = ["other_corner_x", "other_corner_y"]
_EDGE_COLUMNS = [*_CORNER_COLUMNS, *_OTHER_CORNER_COLUMNS]


def cluster_points(points: DataFrame, key: str, radius: float) -> DataFrame:
    """Return each finite point's ``cluster_id`` (the cluster's minimum key) and ``cluster_size``.

    Points are connected if they are strictly closer than ``radius``. ``key`` is a unique integer.
    """
    # A power of two keeps cell boundaries exact, and the cell diagonal is shorter than the radius.
    side = 2.0 ** math.floor(math.log2(checked_radius(radius) / 1.5))
    points = points.where(is_finite(*XY)).select(key, *XY)
    corners = _cell_corner_columns(_CORNER_COLUMNS, XY, side)
    positions_df = materialize(
        positions(points, F.min(key).cast("bigint").alias("lowest")), "positions"
    )
    positions_df = positions_df.withColumns(corners)

    hot_cells_df = SaltingPlan.measure(
        positions_df, _CORNER_COLUMNS, 4 * MAX_POSITIONS_PER_CELL
    ).parts
    build_edges = _build_skewed_cell_edges if hot_cells_df else _build_cell_edges
    members_df = materialize(
        _assign_local_components(build_edges(positions_df, radius, side), side),
        "patch-members",
    )

    overlaps_df = (
        members_df.where("node != patch")
        .selectExpr("node AS a", "patch AS b")
        .distinct()
    )
    components_df = materialize(
        members_df.groupBy("node")
        .agg(F.sum("n_points").alias("n_points"))
        .join(connected_components(overlaps_df), "node", "left")
        .selectExpr("node", "coalesce(component, node) AS cluster_id", "n_points"),
        "patches",
    )
    # No hot keys here: even a huge cluster has few local components, each of bounded size.
    sizes_df = components_df.groupBy("cluster_id").agg(
        F.sum("n_points").alias("cluster_size")
    )
    cells_df = members_df.where("node = patch").join(
        components_df.join(sizes_df, "cluster_id"), "node"
    )
    labelled_df = salted_join(
        points.withColumns(corners), cells_df, _CORNER_COLUMNS, spread_by=[key]
    )
    return labelled_df.select(key, "cluster_id", "cluster_size")


def _cell_corner_columns(
    names: Sequence[str], xy: tuple[str, str], side: float
) -> dict[str, Column]:
    """Return the lower-left corner of a point's cell. Unlike a cell index, it cannot overflow."""
    size = double(side)
    return {
        name: expr(
            f"IF(abs({coord}) < {size} * {2**52}, floor({coord} / {size}) * {size}, {coord})"
        )
        for name, coord in zip(names, xy)
    }


def _build_cell_edges(places: DataFrame, radius: float, side: float) -> DataFrame:
    """Return one edge per connected cell pair, with the first cell's ``lowest`` connecting key.

    Each cell's self-loop holds its ``n_points``.
    """
    is_ordered_pair = (
        "IF(corner_x = other_corner_x, corner_y <= other_corner_y, x < other_x)"
    )
    return (
        distance_join(places, places.select(*XY).toDF(*OTHER_XY), radius)
        .withColumns(_cell_corner_columns(_OTHER_CORNER_COLUMNS, OTHER_XY, side))
        .where(is_ordered_pair)
        .groupBy(*_EDGE_COLUMNS)
        .agg(
            F.min("lowest").alias("lowest"),
            expr("sum(IF(x = other_x AND y = other_y, copies, 0)) AS n_points"),
        )
    )


def _build_skewed_cell_edges(
    places: DataFrame, radius: float, side: float
) -> DataFrame:
    """Like :func:`_build_cell_edges`, but avoids comparing all position pairs in dense cells.

    A sample of a dense cell finds nearly all its edges. The full cell is compared only with
    positions within ``radius`` of its bounding box, in cells that the sample found no edge to.
    """
    bbox = (
        "struct(min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax) AS box"
    )
    aggregations = (
        "count(*) AS n_places",
        "min(lowest) AS first",
        "sum(copies) AS n_points",
        bbox,
    )
    cells_df = places.groupBy(*_CORNER_COLUMNS).agg(*map(expr, aggregations))
    dense_cells_df = materialize(
        cells_df.where(f"n_places > {MAX_POSITIONS_PER_CELL}"), "crowds"
    )

    sample_score = uniform(XY, "delegate") * coalesce("n_places", lit(0))
    sampled_df = (
        salted_join(places, dense_cells_df, _CORNER_COLUMNS, "left", spread_by=XY)
        .where(sample_score < MAX_POSITIONS_PER_CELL)
        .selectExpr(
            *XY, *_CORNER_COLUMNS, "lowest", "nvl2(n_places, 0, copies) AS copies"
        )
    )
    edges_df = materialize(
        _build_cell_edges(materialize(sampled_df, "delegates"), radius, side).union(
            dense_cells_df.select(
                *_CORNER_COLUMNS, *_CORNER_COLUMNS, "first", "n_points"
            )
        ),
        "links",
    )

    bboxes_df = dense_cells_df.select(*_CORNER_COLUMNS, "box").toDF(
        *_OTHER_CORNER_COLUMNS, "box"
    )
    symmetric_edges_df = edges_df.select(*_EDGE_COLUMNS).union(
        edges_df.select(*_OTHER_CORNER_COLUMNS, *_CORNER_COLUMNS)
    )
    nearby_df = distance_join(
        places, bboxes_df, 2 * radius, XY, tuple(_OTHER_CORNER_COLUMNS)
    )
    within_radius_df = materialize(
        nearby_df.where(f"{planar.distance_to_bbox('box', *XY)} < {double(radius)}"),
        "in-reach",
    )
    candidates_df = salted_join(
        within_radius_df, symmetric_edges_df, _EDGE_COLUMNS, "left_anti", spread_by=XY
    )
    other_positions_df = places.select(*_CORNER_COLUMNS, *XY).toDF(
        *_OTHER_CORNER_COLUMNS, *OTHER_XY
    )
    missed_edges_df = (
        salted_join(
            other_positions_df,
            candidates_df,
            _OTHER_CORNER_COLUMNS,
            spread_by=OTHER_XY,
            rows_per_part=10_000,
        )
        .where(f"{DISTANCE} < {double(radius)}")
        .groupBy(*_EDGE_COLUMNS)
        .agg(F.min("lowest"), lit(0))
    )
    return edges_df.union(missed_edges_df)


def _assign_local_components(edges: DataFrame, side: float) -> DataFrame:
    """Return each cell's local components as ``patch``, with their minimum ID as ``node``."""
    tile = [
        floor(col(name) / (side * _CELLS_PER_TILE_SIDE)) for name in _CORNER_COLUMNS
    ]
    return (
        edges.repartition(*tile)
        .sortWithinPartitions(xxhash64(*tile))
        .mapInArrow(
            _find_local_components,
            "corner_x double, corner_y double, patch bigint, n_points bigint",
        )
        .repartition(*_CORNER_COLUMNS)
        .groupBy(*_CORNER_COLUMNS, "patch")
        .agg(F.sum("n_points").alias("n_points"))
        .withColumn("node", F.min("patch").over(Window.partitionBy(*_CORNER_COLUMNS)))
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find connected components in bounded chunks of edges, using a member key as each one's ID.

    Any chunking gives correct clusters; keeping nearby edges together just gives fewer components.
    """
    while chunk := list(islice(batches, _BATCHES_PER_LOCAL_MERGE)):
        edges = pa.Table.from_batches(chunk)
        (x_codes, xs), (y_codes, ys) = (
            pd.factorize(np.concatenate([edges[src_column], edges[dst_column]]))
            for src_column, dst_column in zip(_CORNER_COLUMNS, _OTHER_CORNER_COLUMNS)
        )
        cell_codes, cells = pd.factorize(x_codes * len(ys) + y_codes)
        src, dst = cell_codes.reshape(2, -1)
        roots = local_connected_components(src, dst, len(cells))

        component_ids = np.full(len(cells), np.iinfo(np.int64).max)
        np.minimum.at(component_ids, roots[src], edges["lowest"].to_numpy())
        n_points = np.zeros(len(cells), np.int64)
        np.add.at(n_points, src, edges["n_points"].to_numpy())
        yield pa.record_batch(
            [xs[cells // len(ys)], ys[cells % len(ys)], component_ids[roots], n_points],
            [*_CORNER_COLUMNS, "patch", "n_points"],
        )
