"""Test benchmark overlap against SQL and a brute-force sliding-window reference."""

import math
import random
import re

import duckdb
import pytest

from tallymap.llm import queries, queries_sql
from tallymap.llm.decontamination import (
    OverlapRule,
    compute_benchmark_overlap,
    drop_contaminated,
)
from tallymap.operators import skew
from tallymap.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    column,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows


def make_items_df(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string").coalesce(
        1
    )


def expected_overlap(rows, items, rule):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def matches_window(passage, window):
        width = min(len(window), rule.shingle_words)
        offsets = range(len(window) - width + 1)
        n_matches = sum(
            passage[i : i + width] == window[i : i + width] for i in offsets
        )
        return n_matches >= math.ceil(rule.min_containment * len(offsets))

    windows = [
        (item_id, words[start : start + rule.window_words])
        for item_id, text in items
        if (words := tokenize(text))
        for start in range(max(len(words) - rule.window_words + 1, 1))
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if matches_window(words[start : start + len(window)], window):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_ids - {None}
        ), is_contaminated


def test_contamination_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(queries_sql.BENCHMARK_OVERLAP_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)


def test_overlap_handles_edge_case_documents_and_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "TWO, words"),
        (None, "again"),
        (4, "École"),
        (5, "ÉCOLE é"),
    ]
    items += [
        (6, generate_text(15, "shared id")),
        (6, generate_text(13, "no id")),
        (7, generate_text(9, "repeated row")),
    ]
    actual = compute_benchmark_overlap(
        make_documents_df(spark, EDGE_CASE_ROWS), make_items_df(spark, items)
    )
    assert_same_rows(actual, expected_overlap(EDGE_CASE_ROWS, items, OverlapRule()))


@pytest.mark.parametrize(
    ("rule", "broadcast_bytes"),
    [
        (OverlapRule(), skew.MAX_BROADCAST_BYTES),
        (OverlapRule(filter_bits=1), 0),
        (OverlapRule(window_words=9, shingle_words=2, min_containment=0.75), 10**6),
    ],
)
def test_overlap_matches_brute_force_on_small_vocabulary(
    spark, monkeypatch, rule, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices("aAbbc", k=rng.randrange(90)))) for i in range(60)]
    items = [(i, rows[i][1][6 : 14 + 2 * i]) for i in range(20)]
    actual = compute_benchmark_overlap(
        make_documents_df(spark, rows), make_items_df(spark, items), rule
    )
    assert_same_rows(actual, expected_overlap(rows, items, rule))


def test_contamination_requires_five_percent_overlap_and_full_window(spark):
    item = " ".join(f"w{i}" for i in range(13))
    texts = [
        f"{item} {generate_text(247, 0)}",
        f"{generate_text(248, 0)} {item}",
        item.rsplit(" ", 1)[0],
        None,
    ]
    docs = make_documents_df(spark, texts)
    assert column(
        drop_contaminated(docs, make_items_df(spark, [(1, item)])), "doc_id"
    ) == [1, 2, 3]
    assert drop_contaminated(docs, make_items_df(spark, [])).count() == 4
