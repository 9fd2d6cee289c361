"""Tests for all operators on empty tables, edge-case rows and conflicting column names."""

import inspect

import pytest
from pyspark.sql.functions import expr, lit

from tallymap.llm import queries
from tallymap.llm.context_mixing import train_predictors, with_code_lengths
from tallymap.llm.credentials import scan_secrets
from tallymap.llm.decontamination import compute_benchmark_overlap
from tallymap.llm.language import identify_languages, fit_bloom_filters
from tallymap.llm.packing import pack_documents
from tallymap.llm.personal_data import find_personal_data, train_tagger
from tallymap.llm.personal_data_examples import generate_labelled_examples
from tallymap.llm.repeated_passages import remove_repeated_passages
from tallymap.llm.repetition import measure_repetition
from tallymap.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tallymap.llm.tokens import Vocabulary
from tallymap.llm.toxicity import score_toxicity
from tallymap.llm.word_counts import count_words, compute_unigram_scores
from tallymap.operators import screening
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_no_all_pairs_join, assert_same_rows, collect_tuples

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]
OPERATORS = {
    "secrets": scan_secrets,
    "context mixing": lambda docs: with_code_lengths(docs, train_predictors(docs)),
    "context mixing, joined": lambda docs: with_code_lengths(
        docs, train_predictors(docs, 500)
    ),
    "word counts": lambda docs: compute_unigram_scores(docs, count_words(docs)),
    "near duplicates": near_duplicate_groups,
    "toxicity": score_toxicity,
    "benchmark": lambda docs: compute_benchmark_overlap(
        docs, docs.filter("doc_id = 10").withColumn("item_id", lit(1))
    ),
    "language": lambda docs: identify_languages(
        docs, fit_bloom_filters(docs.withColumn("lang", lit("aa")))
    ),
    "repetition": measure_repetition,
    "personal data": lambda docs: find_personal_data(
        docs, train_tagger(generate_labelled_examples(docs.sparkSession, 200))
    ),
    "packing": lambda docs: pack_documents(docs, Vocabulary.default()).filter(
        "piece = 0"
    ),
    "passages": remove_repeated_passages,
}


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows_with_same_schema(
    spark, odd_corpus, empty_corpus, query
):
    edge_case_df = query(spark, odd_corpus)
    empty_df = query(spark, empty_corpus)
    assert_no_all_pairs_join(edge_case_df)
    assert len(edge_case_df.collect()) >= len(EDGE_CASE_ROWS)
    assert (empty_df.dtypes, empty_df.collect()) == (edge_case_df.dtypes, [])


@pytest.mark.parametrize(
    "name", ["near duplicates", "benchmark", "packing", "passages"]
)
def test_accepts_non_nullable_int_ids(spark, name):
    docs = spark.range(9, 12).select(
        expr("int(id) AS doc_id"), lit(generate_text(40, 0)).alias("text")
    )
    assert sorted(row.doc_id for row in OPERATORS[name](docs).collect()) == [9, 10, 11]


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_unaffected_by_extra_columns(spark, name):
    invalid_utf8_df = spark.sql("SELECT 13L, string(x'41ff20c3')")
    docs = make_documents_df(spark, EDGE_CASE_ROWS).union(invalid_utf8_df)
    baseline_df = OPERATORS[name](docs)
    expected = collect_tuples(baseline_df.withColumn("text", lit(0)))
    assert len(expected) == len(EDGE_CASE_ROWS) + 1
    actual_df = OPERATORS[name](with_conflicting_columns(docs)).select(
        baseline_df.columns
    )
    assert_same_rows(actual_df.withColumn("text", lit(0)), expected)


@pytest.mark.parametrize("operator", [drop_near_duplicates, remove_repeated_passages])
def test_non_broadcast_fallback_returns_same_rows(spark, monkeypatch, operator):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ).withColumn("_block", lit(1))
    expected = collect_tuples(operator(docs))
    monkeypatch.setattr(screening, "fits_broadcast", lambda table, row_bytes: False)
    assert_same_rows(operator(docs), expected)
