"""Estimate the cardinality of a distance self-join by importance sampling of dense cells.

Coincident pairs are counted exactly. For the rest, positions are sampled as probes and their
neighbours are counted across the whole table. A cell's probe quota grows quadratically with its
point count, as its pair count does, so small areas that produce many pairs are not missed.
Sampling is hash-based, which makes the estimate deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from tallymap.functions.splits import uniform
from tallymap.operators.skew import ensure_parallelism
from tallymap.operators.spatial import grid
from tallymap.operators.spatial.grid import CELL_COLUMNS, OTHER_XY, XY
from tallymap.operators.spatial.proximity import positions
from tallymap.session import create_small_dataframe
from tallymap.storage import materialize

_CELL_KEY = ["radius", *CELL_COLUMNS]
_ESTIMATES_SCHEMA = "radius double, n_points bigint, estimated_pairs bigint"


def estimate_pair_counts(
    points: DataFrame, radii: Sequence[float], n_probes: int = 5_000
) -> DataFrame:
    """Return ``n_points`` and ``estimated_pairs`` (ordered, including self-pairs) for each radius.

    The standard error is about ``1.3 / sqrt(n_probes)``. Estimates are non-decreasing in radius.
    """
    spark, radii = points.sparkSession, sorted(set(map(grid.checked_radius, radii)))
    distinct_positions = ensure_parallelism(
        materialize(positions(points), "positions"), *XY
    )
    gridded = grid.with_cell(
        distinct_positions.withColumn("radius", explode(lit(radii))), "2 * radius"
    )
    cell_counts = gridded.groupBy(*_CELL_KEY).agg(
        expr("sum(copies) AS n"), expr("sum(copies * copies) AS equal")
    )
    cells = materialize(cell_counts, "cells")
    sum_exprs = ("sum(n) AS n", "sum(equal) AS equal", "sum(n * n) AS squares")
    totals = sorted(cells.groupBy("radius").agg(*map(expr, sum_exprs)).collect())
    if not totals:
        return create_small_dataframe(
            spark, [(radius, 0, 0) for radius in radii], _ESTIMATES_SCHEMA
        )

    non_coincident = _estimate_non_coincident_pairs(
        gridded, _sample_cells(cells, totals, n_probes), n_probes
    )
    estimates = accumulate(
        (row.equal + non_coincident.get(row.radius, 0) for row in totals), max
    )
    rows = [(row.radius, row.n, estimate) for row, estimate in zip(totals, estimates)]
    return create_small_dataframe(spark, rows, _ESTIMATES_SCHEMA)


def _sample_cells(cells: DataFrame, totals: Sequence[Row], n_probes: int) -> DataFrame:
    """Assign each cell a probe ``quota``, sampling it with that probability if it is below 1."""
    when_clauses = " ".join(
        f"WHEN {grid.double(row.radius)} THEN {row.squares}" for row in totals
    )
    quotas = cells.withColumn(
        "quota", expr(f"{n_probes} * pow(n, 2) / CASE radius {when_clauses} END")
    )
    return quotas.filter(uniform(_CELL_KEY, "cell") < col("quota"))


def _estimate_non_coincident_pairs(
    gridded: DataFrame, sampled_cells: DataFrame, n_probes: int
) -> dict[float, int]:
    """Estimate the number of pairs with different positions for each radius.

    Quotas sum to ``n_probes`` per radius, which bounds both broadcasts regardless of the data.
    In very dense cells the neighbours are sampled as well, which bounds the work per probe.
    """

    def sample_positions(seed: str, samples_per_cell: str, how: str) -> DataFrame:
        return (
            gridded.join(broadcast(sampled_cells), _CELL_KEY, how)
            .withColumn("chance", expr(f"least({samples_per_cell} * copies / n, 1)"))
            .filter(uniform(["radius", *XY], seed) < col("chance"))
        )

    probes = (
        sample_positions("probe", "greatest(quota, 1)", "inner")
        .selectExpr("radius", *XY, "copies / chance / least(quota, 1)")
        .toDF("radius", *OTHER_XY, "weight")
    )
    estimates = (
        grid.with_cell(
            sample_positions("neighbour", f"{n_probes} / 2", "left"), "radius"
        )
        .join(
            broadcast(
                grid.explode_to_nearby_cells(probes, "radius", "radius", OTHER_XY)
            ),
            _CELL_KEY,
        )
        .filter(f"{grid.DISTANCE} < radius AND {grid.POSITIONS_DIFFER}")
        .groupBy("radius", "weight")
        .agg(expr("sum(copies / chance) AS neighbours"))
        .groupBy("radius")
        .agg(expr("sum(bigint(rint(weight * neighbours)))"))
    )
    return dict(estimates.collect())
