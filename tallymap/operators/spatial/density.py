"""Exact neighbour counts that avoid enumerating pairs for duplicate points and dense clusters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tallymap.functions.columns import is_finite
from tallymap.operators.skew import SaltingPlan, lookup_join, salted_join
from tallymap.operators.spatial import discs, grid
from tallymap.operators.spatial.grid import CELL_COLUMNS, OTHER_XY, XY
from tallymap.operators.spatial.proximity import distance_join, positions
from tallymap.storage import materialize

# Above roughly this many distinct positions near a cell, counting by bounding box beats a pair join.
CROWDED_CELL = 1_000

_POSITIONS_PER_SLAB = 500_000
_TASKS_PER_CORE = 3

_HAS_OTHER_POINT = f"(copies > 1 OR {grid.POSITIONS_DIFFER})"
_SLAB_COLUMNS = ("_place_slab", "_site_slab")


def count_neighbours(points: DataFrame, key: str, radius: float) -> DataFrame:
    """Return ``n_neighbours`` closer than ``radius`` and their ``min_distance`` per finite point.

    Points are joined to distinct positions, so the cost of duplicates is linear, not quadratic.
    Cells with many distinct positions are counted with bounding-box pruning instead.
    """
    cell_size = 2 * grid.checked_radius(radius)
    distinct_positions = materialize(positions(points), "positions")
    sites = distinct_positions.toDF(*OTHER_XY, "copies")
    queries = grid.with_cell(distinct_positions, cell_size)
    points = grid.with_cell(points.filter(is_finite(*XY)).select(key, *XY), cell_size)
    nearby_sites = grid.explode_to_nearby_cells(distinct_positions, radius, cell_size)
    salting = SaltingPlan.measure(nearby_sites, CELL_COLUMNS, CROWDED_CELL // 2)

    pairs = distance_join(
        salting.other_rows(points).drop(*CELL_COLUMNS), sites, radius, spread_by=[key]
    )
    neighbour_distance = expr(f"IF({_HAS_OTHER_POINT}, distance, NULL) AS distance")
    matches = pairs.select(key, "copies", neighbour_distance)
    if salting.parts:
        hot_counts = _count_neighbours_by_slab(
            salting.hot_rows(queries), salting.hot_rows(nearby_sites), radius
        )
        hot_matches = salted_join(
            salting.hot_rows(points), hot_counts, XY, spread_by=[key]
        )
        matches = matches.union(hot_matches.select(key, "copies", "distance"))
    return matches.groupBy(key).agg(
        expr("sum(copies) - 1 AS n_neighbours"), F.min("distance").alias("min_distance")
    )


def _count_neighbours_by_slab(
    queries: DataFrame, sites: DataFrame, radius: float
) -> DataFrame:
    """Return total ``copies`` and minimum ``distance`` of the sites in range of each query point.

    Both tables are partitioned into slabs of bounded size and compared one slab pair at a time
    within each cell. Only positions are shuffled; candidate pairs are never materialized as rows.
    """

    def compare_slabs(query_slab: pa.Table, site_slab: pa.Table) -> pa.Table:
        xy = np.array([query_slab[name].to_numpy() for name in XY])
        site_array = np.array([site_slab[name].to_numpy() for name in (*XY, "copies")])
        counts = discs.count_within_radius(xy, site_array, radius)
        min_distances = discs.nearest_distance_within_radius(xy, site_array, radius)
        columns = [*xy, counts, pa.array(min_distances, mask=np.isinf(min_distances))]
        return pa.table(columns, [*XY, "copies", "distance"]).filter(counts > 0)

    cores = queries.sparkSession.sparkContext.defaultParallelism
    (queries, query_slabs), (sites, site_slabs) = map(
        _assign_slabs, (queries, sites), _SLAB_COLUMNS
    )
    sides = lookup_join(queries, site_slabs, CELL_COLUMNS), lookup_join(
        sites, query_slabs, CELL_COLUMNS
    )
    n_partitions = max(_TASKS_PER_CORE * cores, sides[1].count() // _POSITIONS_PER_SLAB)
    keys = [*CELL_COLUMNS, *_SLAB_COLUMNS]
    grouped_queries, grouped_sites = (
        side.repartition(n_partitions, *keys).groupBy(keys) for side in sides
    )
    return (
        grouped_queries.cogroup(grouped_sites)
        .applyInArrow(
            compare_slabs, "x double, y double, copies bigint, distance double"
        )
        .groupBy(*XY)
        .agg(F.sum("copies").alias("copies"), F.min("distance").alias("distance"))
    )


def _assign_slabs(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Return the positions with a slab ID (a range partition along x), and the slab IDs per cell."""
    partitioned = rows.repartitionByRange(
        rows.count() // _POSITIONS_PER_SLAB + 1, *CELL_COLUMNS, *XY
    )
    with_slab_id = materialize(
        partitioned.withColumn(name, spark_partition_id()), "slabs"
    )
    return with_slab_id, materialize(
        with_slab_id.select(*CELL_COLUMNS, name).distinct(), "cell-slabs"
    )
