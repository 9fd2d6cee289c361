"""Near-duplicate document clustering with SimHash fingerprints.

A fingerprint bit is set if it is set in more than half of the text's word shingle hashes, so
similar texts get similar fingerprints. Fingerprints are deduplicated before the search, so each
is compared once regardless of how many documents share it.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, lit, struct

from tallymap.llm.hamming_join import find_similar_pairs
from tallymap.llm.texts import (
    document_key,
    wrap_rows_with_key,
    per_text,
    shingles,
    text_hash,
)
from tallymap.operators.graphs import connected_components
from tallymap.operators.screening import bloom_filter_join
from tallymap.operators.skew import lookup_join
from tallymap.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text`` from the XXH64 hashes of its ASCII-lowercased shingles.

    Repeated shingles count each time, and a tied bit is 0. A text with too few words is a single
    shingle, and a null text or one without words has fingerprint 0.
    """
    result = per_text(
        partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
    )
    return result.fingerprint.alias("fingerprint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` (in rows).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. ``component_id`` is the group's lowest id, null only if all its ids are null.
    Duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    clustered = _cluster_near_duplicates(docs, shingle_words, max_distance)
    return clustered.select("doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the lowest id, nulls last.

    Ties on id are broken by text hash, and any remaining ties arbitrarily.
    All input columns are preserved, regardless of their names.
    """
    members = _cluster_near_duplicates(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    duplicate_keys = materialize(
        members.groupBy(document_key(), "is_first")
        .count()
        .filter("NOT is_first OR count > 1"),
        "duplicates",
    )
    keyed_rows = wrap_rows_with_key(docs)
    deduplicated = bloom_filter_join(
        keyed_rows, duplicate_keys, ["document"], "left_anti"
    )
    tied_keys = duplicate_keys.filter("is_first")
    if not tied_keys.isEmpty():
        tied_rows = bloom_filter_join(keyed_rows, tied_keys, ["document"], "left_semi")
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates(["document"]))
    return deduplicated.select("row.*")


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(
        docs.select("doc_id", text_hash(), fingerprint(shingle_words)), "simhash"
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_key")
    aggregations = F.min(sort_key).alias("first"), count("*").alias("n")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*aggregations), "fingerprints"
    )
    components = connected_components(
        find_similar_pairs(distinct_fingerprints, max_distance)
    )
    clustered = materialize(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter("n > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint")),
        "shared-fingerprints",
    )
    groups = clustered.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n").alias("n")
    )
    labels = lookup_join(
        clustered.select("fingerprint", "component"), groups, ["component"]
    )
    labels = materialize(labels.drop("component"), "groups")
    canonical_key = coalesce("first", sort_key)
    return lookup_join(
        fingerprints, labels, ["fingerprint"], "left", row_bytes=96
    ).select(
        *fingerprints.columns,
        canonical_key.doc_id.alias("component_id"),
        coalesce("n", lit(1)).alias("group_size"),
        (canonical_key == sort_key).alias("is_first"),
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict[str, np.ndarray]:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for text_bits, text in zip(fingerprint_bits, texts):
        words = text.as_buffer().to_pybytes().lower().split()
        shingle_bytes = map(b" ".join, shingles(words, shingle_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingle_bytes, repeat(HASH_SEED)), "<u8"
        )
        hash_bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        text_bits[:] = hash_bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return {"fingerprint": np.packbits(fingerprint_bits).view("<i8")}
