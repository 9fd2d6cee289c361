"""Self-join 64-bit fingerprints by Hamming distance without comparing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tallymap.llm import pigeonhole
from tallymap.llm.pigeonhole import HISTOGRAM_BITS, N_BITS, BitPositions, build_bitmask
from tallymap.operators.skew import lookup_join
from tallymap.session import create_small_dataframe
from tallymap.storage import materialize

MAX_BUCKET_ROWS = 512

_BUCKET_KEYS = ["mask", "bucket"]
_ENTRY_SCHEMA = "mask bigint, fingerprint bigint, flips bigint, is_probe boolean"


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``a < b`` within Hamming distance ``max_distance``.

    The input must be a materialized table of distinct values. Each value is indexed under every
    bit partition and probes the partitions that :mod:`~tallymap.llm.pigeonhole` selects for it.
    ``n_partitions`` and ``max_bucket_rows`` affect performance only, not the result.
    """
    fingerprints, n_rows = fingerprints.select("fingerprint"), fingerprints.count()
    n_partitions = n_partitions or pigeonhole.choose_partition_count(
        n_rows, max_distance
    )
    bit_pair_counts = _sum_counts(fingerprints, _count_bit_pairs)
    partitions = pigeonhole.group_correlated_bits(
        bit_pair_counts, max(n_rows, 1), n_partitions
    )
    histograms = _sum_counts(fingerprints, partial(_count_projections, partitions))

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for partition in partitions:
                yield _build_entry_batch(
                    partition, values, np.zeros_like(values), is_probe=False
                )
            for probe in pigeonhole.generate_probes(
                values, partitions, histograms, max_distance
            ):
                yield _build_entry_batch(*probe, is_probe=True)

    entries = fingerprints.mapInArrow(generate_entries, _ENTRY_SCHEMA)
    entries = _split_oversized_buckets(entries, max_distance, max_bucket_rows)
    indexed = entries.filter("NOT is_probe").selectExpr(
        *_BUCKET_KEYS, "fingerprint AS a"
    )
    probes = entries.filter("is_probe").selectExpr(*_BUCKET_KEYS, "fingerprint AS b")
    verified = indexed.join(probes, _BUCKET_KEYS).filter(
        f"a < b AND bit_count(a ^ b) <= {max_distance:d}"
    )
    return verified.select("a", "b").distinct()


def _split_oversized_buckets(
    entries: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Assign each entry a ``bucket``, repeatedly splitting oversized buckets.

    The bits on which a bucket's entries may still differ are split into ``max_distance + 1`` parts.
    Entries within that distance match on at least one part, so they still share a sub-bucket.
    """
    finalised = []
    while True:
        bucket = expr("(fingerprint ^ flips) & mask")
        entries = materialize(entries.withColumn("bucket", bucket), "probes")
        sizes = (
            entries.filter(f"bit_count(~mask) > {max_distance:d}")
            .groupBy(_BUCKET_KEYS)
            .count()
        )
        oversized = materialize(
            sizes.filter(col("count") > max_bucket_rows).drop("count"), "crowded"
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, finalised, entries)

        finalised.append(lookup_join(entries, oversized, _BUCKET_KEYS, "left_anti"))
        mask_pairs = [
            (mask, extended)
            for mask in masks
            for extended in _extend_mask(mask, max_distance + 1)
        ]
        extended_masks = create_small_dataframe(
            entries.sparkSession, mask_pairs, "mask bigint, wider bigint"
        )
        entries = (
            lookup_join(entries, oversized, _BUCKET_KEYS, "left_semi")
            .join(broadcast(extended_masks), "mask")
            .selectExpr("wider AS mask", "fingerprint", "flips", "is_probe")
        )


def _extend_mask(mask: int, n_parts: int) -> list[int]:
    unmasked_bits = [bit for bit in range(N_BITS) if not mask >> bit & 1]
    return [
        mask | build_bitmask(unmasked_bits[part::n_parts]) for part in range(n_parts)
    ]


def _build_entry_batch(
    bits: BitPositions, values: np.ndarray, flips: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    mask = np.full(len(values), build_bitmask(bits))
    probe_flags = np.full(len(values), is_probe)
    return pa.record_batch(
        {"mask": mask, "fingerprint": values, "flips": flips, "is_probe": probe_flags}
    )


def _count_bit_pairs(values: np.ndarray) -> np.ndarray:
    bits = (values[:, None] >> np.arange(N_BITS) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64)


def _count_projections(
    partitions: Sequence[BitPositions], values: np.ndarray
) -> np.ndarray:
    groups = [pigeonhole.histogram_bits(partition) for partition in partitions]
    counts = np.zeros(
        (len(groups), max(map(len, groups)), 1 << HISTOGRAM_BITS), np.int64
    )
    for partition_counts, partition_groups in zip(counts, groups):
        for histogram, bits in zip(partition_counts, partition_groups):
            np.add.at(histogram, pigeonhole.project_bits(values, bits), 1)
    return counts


def _sum_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``count_fn`` over all fingerprint batches. It must return a fixed-shape array."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(
            sum(count_fn(batch["fingerprint"].to_numpy()) for batch in batches)
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    partial_counts = fingerprints.mapInArrow(
        compute_partial_counts, "cell bigint, n bigint"
    )
    cells, sums = partial_counts.groupBy("cell").sum("n").toArrow().columns
    total = count_fn(np.empty(0, np.int64))
    total.flat[cells.to_numpy()] = sums.to_numpy()
    return total
