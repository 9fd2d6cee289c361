"""Exact nearest-site search with no distance limit.

Most points are resolved by one join with the sites around their grid cell. The rest (points in
sparse regions, distant outliers and points among very dense sites) traverse a pyramid index of
bounding boxes. Each level is a join that prunes the boxes that cannot contain the nearest site.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from tallymap.functions.columns import is_finite
from tallymap.operators.ordering import top_k_per_group
from tallymap.operators.skew import SaltingPlan, choose_partition_count
from tallymap.operators.spatial import pyramid
from tallymap.operators.spatial.grid import (
    CELL_COLUMNS,
    DISTANCE,
    OTHER_XY,
    XY,
    double,
    explode_to_nearby_cells,
    with_cell,
)
from tallymap.session import run_concurrently
from tallymap.storage import materialize

MAX_SITES_PER_CELL = 256

# Spark sizes tasks by their input, not by the much larger set of candidates they have to sort.
_ROWS_PER_TASK = 250_000

# At 1.3 mean spacings, about 1 in 200 uniformly distributed points has no site within the radius.
_RADIUS_IN_SPACINGS = 1.3

# The minimum struct selects the nearest site, breaking ties by the lowest site key.
_NEAREST_SITE_AGG = f"min(named_struct('distance', {DISTANCE}, 'site', _site)) AS _best"


def find_nearest_site(
    points: DataFrame, key: str, sites: DataFrame, site_key: str
) -> DataFrame:
    """Return each finite point's ``key`` with the ``site_key`` and ``distance`` of its nearest site.

    Both tables must have ``x`` and ``y``. Ties are broken by the lowest site key. If there are no
    sites, the last two columns are null.
    """
    points = points.filter(is_finite(*XY)).select(key, *XY)
    deduplicated = sites.filter(is_finite(*XY)).groupBy(*XY).agg(F.min(site_key))
    unique_sites = materialize(deduplicated.toDF(*OTHER_XY, "_site"), "sites")
    radius = _RADIUS_IN_SPACINGS * _estimate_site_spacing(unique_sites)
    cell_matches, index = run_concurrently(
        points.sparkSession,
        lambda: materialize(
            _find_nearest_in_cell(points, key, unique_sites, radius), "nearby-sites"
        ),
        lambda: pyramid.PyramidIndex.build(unique_sites, leaf_size=radius),
    )

    is_resolved = expr(f"(_best.distance < {double(radius)}) IS TRUE")
    unresolved = cell_matches.filter(~is_resolved).selectExpr(
        key, *XY, "_best.distance AS _reach"
    )
    index_matches = (
        index.around_nearest(unresolved, [key])
        .groupBy(key)
        .agg(expr(_NEAREST_SITE_AGG))
    )
    matches = (
        cell_matches.filter(is_resolved).drop(*XY).union(index_matches)
        if index.n_sites
        else cell_matches
    )
    return matches.select(key, col("_best.site").alias(site_key), "_best.distance")


def _estimate_site_spacing(sites: DataFrame) -> float:
    """Estimate the typical distance between sites, using quartiles for robustness to outliers."""
    quartiles = (percentile_approx(axis, [0.25, 0.75], 100) for axis in OTHER_XY)
    n, *ranges = sites.agg(count("*"), *quartiles).first()
    if not n:
        return 1.0
    width, height = (2 * (high - low) for low, high in ranges)
    return math.sqrt(width * height / n) or (width + height) / n or 1.0


def _find_nearest_in_cell(
    points: DataFrame, key: str, sites: DataFrame, radius: float
) -> DataFrame:
    """Return all points with ``_best``, which is the nearest site if closer than ``radius``.

    Otherwise it holds a site not much farther away, or nulls if the cell is empty or too dense.
    """
    nearby_sites = explode_to_nearby_cells(sites, radius, 2 * radius, OTHER_XY)
    sparse_cell_sites = (
        top_k_per_group(nearby_sites, CELL_COLUMNS, ["_site"], MAX_SITES_PER_CELL + 1)
        .withColumn("_n_sites", count("*").over(Window.partitionBy(*CELL_COLUMNS)))
        .filter(f"_n_sites <= {MAX_SITES_PER_CELL}")
    )
    gridded = with_cell(points, 2 * radius)
    salting = SaltingPlan.measure(gridded, CELL_COLUMNS)
    n_partitions = choose_partition_count(
        gridded.select(*CELL_COLUMNS).union(nearby_sites.select(*CELL_COLUMNS)),
        _ROWS_PER_TASK,
    )
    sides = salting.split(gridded, [key]), salting.replicate(sparse_cell_sites)
    salted_points, replicated_sites = (
        side.repartition(n_partitions, *salting.salted_keys) for side in sides
    )
    return (
        salted_points.join(replicated_sites.hint("merge"), salting.salted_keys, "left")
        .filter(f"{DISTANCE} < {double(radius)} OR coalesce(place, 1) = 1")
        .groupBy(key, *XY)
        .agg(expr(_NEAREST_SITE_AGG))
    )
