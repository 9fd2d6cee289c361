"""Tests for the corpus pipeline. The insults and password in this file are synthetic."""

import pytest

import corpus_pipeline
from tallymap.llm.corpus import read_corpus_table
from tallymap.llm.packing import pack_documents
from tallymap.llm.tokens import Vocabulary
from tallymap.storage import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_tuples

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_DOCS = {doc_id: generate_text(120, doc_id) for doc_id in range(20)}
DIRTY_DOCS = {
    20: f"You 1d10t, you moron. {generate_text(20, 'rude')}",
    21: CLEAN_DOCS[3].upper(),
    22: f"{generate_text(100, 'leak')} {BENCHMARK_ITEM}",
    23: f"{generate_text(40, 'secret')} password=made-up-123 ü",
}
REDACTED_TEXT = f"{generate_text(40, 'secret')} [REDACTED] ü"


@pytest.fixture(scope="module")
def planted_corpus(spark, tmp_path_factory):
    rows = [
        (doc_id, text, "aa", "web", len(text))
        for doc_id, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=rows,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def stage_results(spark, corpus_dir):
    """Yield the rows after each document stage, asserting that extra columns are preserved."""
    docs = input_df = with_conflicting_columns(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        rows = collect_tuples(docs)
        assert docs.dtypes == input_df.dtypes
        assert {row[5:] for row in rows} == {("extra",) * len(CONFLICTING_COLUMNS)}
        yield [row[:5] for row in rows]


def test_each_stage_affects_only_its_target_documents(spark, planted_corpus):
    results = list(stage_results(spark, planted_corpus))
    for rows, remaining_dirty_ids in zip(
        results, [{21, 22, 23}, {22, 23}, {23}, {23}], strict=True
    ):
        assert sorted(row[0] for row in rows) == sorted(
            {*CLEAN_DOCS, *remaining_dirty_ids}
        )
    expected = CLEAN_DOCS | {23: REDACTED_TEXT}
    assert_same_rows(
        results[-1],
        [(doc_id, text, "aa", "web", len(text)) for doc_id, text in expected.items()],
    )


def test_pipeline_packs_retained_documents(spark, planted_corpus):
    retained_df = make_documents_df(spark, [*CLEAN_DOCS.items(), (23, REDACTED_TEXT)])
    expected = collect_tuples(pack_documents(retained_df, Vocabulary.default()))
    assert_same_rows(corpus_pipeline.run(spark, planted_corpus), expected)


def test_stages_handle_edge_case_rows(spark, odd_corpus):
    *_, rows = stage_results(spark, odd_corpus)
    assert [row[:2] for row in rows if not (row[1] or "").strip()] == [(1, None)]
    assert [row[0] for row in rows].count(10) == 1
    assert None in [row[0] for row in rows]


def test_empty_corpus_returns_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
