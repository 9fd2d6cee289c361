"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from tallymap.operators.skew import salted_join
from tallymap.storage import materialize, drop_scratch_tables

MAX_EDGES_IN_ONE_TASK = 2_000_000


def connected_components(
    edges: DataFrame, max_edges_in_one_task: int = MAX_EDGES_IN_ONE_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list ``a, b`` with the minimum node id in its ``component``.

    While the graph is large, it is contracted by mapping each node to the lowest-hash node among
    itself and its neighbours. Each iteration is expected to remove a constant fraction of the
    nodes regardless of topology, so the iteration count is logarithmic even for a long chain.
    Once at most ``max_edges_in_one_task`` edges remain, the graph is solved in a single task.
    """
    edges = materialize(edges.selectExpr("bigint(a) AS a", "bigint(b) AS b"), "edges")
    contractions = []
    while edges.count() > max_edges_in_one_task:
        contractions.append(
            materialize(
                _select_representatives(edges, seed=len(contractions)), "leaders"
            )
        )
        partially_remapped = materialize(
            _remap_column(edges, "a", contractions[-1]), "edges"
        )
        drop_scratch_tables(edges)
        remapped = _remap_column(partially_remapped, "b", contractions[-1])
        canonical_edges = remapped.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(canonical_edges.distinct(), "edges")
        drop_scratch_tables(partially_remapped)
    components = edges.coalesce(1).mapInArrow(
        _compute_partition_components, "node bigint, component bigint"
    )
    if not contractions:
        return components

    for representatives in reversed(contractions):
        components = materialize(
            _remap_column(representatives, "component", components), "components"
        )
    return _remap_column(
        components, "component", components.groupBy("component").agg(F.min("node"))
    )


def local_connected_components(
    a: np.ndarray, b: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the minimum node id in each node's component, given zero-based edges ``a[i], b[i]``."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    representative = min_by("choice", xxhash64(lit(seed), "choice"))
    return candidates.groupBy("node").agg(representative.alias("component"))


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Remap ``column`` using the (old, new) table ``mapping``, leaving unmatched values as is."""
    joined = salted_join(
        df, mapping.toDF(column, "_new"), [column], "left", spread_by=df.columns
    )
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)


def _compute_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        roots = local_connected_components(*node_indices.reshape(2, -1), len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
