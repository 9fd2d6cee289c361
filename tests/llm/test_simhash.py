"""Tests for SimHash grouping and the Hamming join against an all-pairs comparison."""

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from tallymap.llm import pigeonhole, queries
from tallymap.llm.hamming_join import find_similar_pairs
from tallymap.llm.simhash import drop_near_duplicates
from tallymap.operators import skew
from tallymap.session import create_small_dataframe
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import assert_no_all_pairs_join, assert_same_rows


def fingerprint(text):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distances(values):
    bits = np.asarray(values).astype(np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits)


def make_clustered_hashes():
    """Generate hashes with one dense cluster, a few small clusters and isolated values."""
    rng = random.Random(0)
    hashes = {0, -1, 1, -(2**63)}
    for size, n_variable_bits in [(900, 12), (40, 8), (30, 64), *[(1, 4)] * 300]:
        centre, variable_bits = rng.getrandbits(64) - 2**63, rng.sample(
            range(64), n_variable_bits
        )
        flips = (rng.sample(variable_bits, rng.randrange(5)) for _ in range(size))
        hashes |= {centre ^ pigeonhole.build_bitmask(bits) for bits in flips}
    return sorted(hashes)


def test_query_returns_fingerprints_and_connected_components(spark, corpus):
    ids, texts = zip(*read_stored_rows(corpus))
    fingerprints = np.array([fingerprint(text) for text in texts], np.uint64)
    reachable = hamming_distances(fingerprints) <= 2
    while ((expanded := reachable.astype(float) @ reachable > 0) != reachable).any():
        reachable = expanded
    expected = []
    for doc_id, value, members in zip(
        ids, fingerprints, map(np.flatnonzero, reachable)
    ):
        min_doc_id = min((ids[i] for i in members if ids[i] is not None), default=None)
        expected.append((doc_id, f"{value:016x}", min_doc_id, len(members)))
    assert_same_rows(queries.simhash_groups(spark, corpus), expected)


@pytest.mark.parametrize(
    ("max_distance", "n_partitions", "bucket_rows"),
    [(2, None, 512), (2, 2, 512), (2, 3, 40), (3, 2, 150), (1, 1, 512), (0, None, 512)],
)
def test_join_returns_exactly_the_pairs_within_max_distance(
    spark, max_distance, n_partitions, bucket_rows
):
    hashes = make_clustered_hashes()
    hashes_df = create_small_dataframe(
        spark, [[value] for value in hashes], "fingerprint bigint"
    ).coalesce(2)
    pairs_df = find_similar_pairs(hashes_df, max_distance, n_partitions, bucket_rows)
    expected_indices = np.argwhere(
        np.triu(hamming_distances(hashes) <= max_distance, 1)
    )
    assert_no_all_pairs_join(pairs_df)
    assert_same_rows(pairs_df, [(hashes[a], hashes[b]) for a, b in expected_indices])


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(4, 4, 50)).cumsum(axis=1)
    feasible = [
        choice for choice in product(range(-1, 4), repeat=4) if sum(choice) == 3 - 4 + 1
    ]
    for query, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        totals = [
            sum(costs[p, t, query] for p, t in enumerate(c) if t >= 0) for c in feasible
        ]
        assert tuple(thresholds) == feasible[np.argmin(totals)]


def test_correlated_bits_share_a_partition_that_is_not_probed():
    rng = np.random.default_rng(0)
    correlated_bits = list(range(0, 64, 3))
    bits = rng.integers(2, size=(4_000, 64))
    bits[:, correlated_bits] = bits[:, :1]
    partitions = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(partitions[0]) == correlated_bits
    assert sorted(sum(partitions, [])) == list(range(64))

    hashes = np.bitwise_or.reduce(bits << np.arange(64), axis=1)
    histograms = [
        [
            np.bincount(pigeonhole.project_bits(hashes, group), minlength=2_048)
            for group in groups
        ]
        for groups in map(pigeonhole.histogram_bits, partitions)
    ]
    probed = [
        probe[0]
        for probe in pigeonhole.generate_probes(hashes, partitions, histograms, 2)
    ]
    assert partitions[0] not in probed


def test_large_corpus_uses_fewer_bit_partitions():
    assert [
        pigeonhole.choose_partition_count(n, 2) for n in (0, 10**6, 10**10)
    ] == [3, 3, 2]


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    original, duplicated_text, null_id_text, unique_text = (
        generate_text(6_000, seed) for seed in range(4)
    )
    near_duplicate = f"{original} also"
    assert (fingerprint(original) ^ fingerprint(near_duplicate)).bit_count() == 2
    retained = [
        (3, original),
        (1, duplicated_text),
        (None, null_id_text),
        (3, unique_text),
        (7, None),
    ]
    dropped = [
        (None, original),
        (4, near_duplicate),
        (1, duplicated_text),
        (None, null_id_text),
        (8, " "),
    ]
    uppercase_copies = [(doc_id, original.upper()) for doc_id in range(10, 40)]
    assert_same_rows(
        drop_near_duplicates(
            make_documents_df(spark, dropped + uppercase_copies + retained)
        ),
        retained,
    )
