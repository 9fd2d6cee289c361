"""Tests for passage deduplication against a brute-force comparison of sentence spans."""

import math
import random
import zlib
from itertools import accumulate, chain, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymap.llm import queries
from tallymap.llm.repeated_passages import (
    PassageRule,
    remove_repeated_passages,
    split_sentences,
)
from tallymap.operators import skew
from tests.llm.corpora import column, make_documents_df, generate_text, read_stored_rows
from tests.support import assert_same_rows, collect_tuples


def clause_starts(sentence, max_words):
    def rank_boundary(offset):
        word = sentence[offset - 1]
        return word[-1] not in ",;:", zlib.crc32(word.encode()) >> 3

    window_starts = range(1, len(sentence) - max_words + 1)
    return {
        min(range(start, start + max_words), key=rank_boundary)
        for start in window_starts
    }


def expected_deduplicated_rows(rows, rule):
    def hash_sentence_spans(sentences, bounds):
        for first in range(len(sentences)):
            for last in range(first, min(first + rule.words_alone, len(sentences))):
                span = sentences[first : last + 1]
                n = sum(map(len, span))
                if (
                    len(span) >= rule.sentences
                    and n >= rule.words
                    or n >= rule.words_alone
                ):
                    yield hash(span), bounds[first], bounds[last + 1]

    def find_shortest_spans(spans, n_words, bounds, clause_bounds):
        ends = {start: start + rule.words_alone for start in clause_bounds}
        starts = {end: end - rule.words_alone for end in clause_bounds}
        for _, start, end in spans:
            ends[start], starts[end] = min(ends[start], end), max(starts[end], start)
        ranges = {*ends.items(), *((start, end) for end, start in starts.items())}
        return sorted(
            (start, end) for start, end in ranges if start >= 0 and end <= n_words
        )

    ranked_rows = [
        (math.inf if doc_id is None else doc_id, doc_id, text) for doc_id, text in rows
    ]
    first_rank_by_hash = {}
    for rank, doc_id, text in sorted(ranked_rows, key=lambda row: row[0]):
        sentences = tuple(
            tuple(sentence.split()) for sentence in split_sentences(text or "")
        )
        words, bounds = tuple(chain(*sentences)), list(
            accumulate(map(len, sentences), initial=0)
        )
        clause_bounds = set(bounds)
        for start, sentence in zip(bounds, sentences):
            clause_bounds.update(
                start + offset for offset in clause_starts(sentence, rule.clause_words)
            )
        sentence_spans = list(hash_sentence_spans(sentences, bounds))
        word_spans = [
            (hash(words[a:b]), a, b)
            for a, b in find_shortest_spans(
                sentence_spans, len(words), bounds, clause_bounds
            )
        ]
        seen_in_doc, removed_positions = set(), set()
        for span_hash, start, end in sentence_spans + word_spans:
            if (
                span_hash in seen_in_doc
                or first_rank_by_hash.setdefault(span_hash, rank) < rank
            ):
                inner_bounds = clause_bounds.intersection(range(start, end + 1))
                removed_positions.update(range(min(inner_bounds), max(inner_bounds)))
            seen_in_doc.add(span_hash)
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        n_removed_sentences = sum(
            removed_positions.issuperset(range(*pair)) for pair in pairwise(bounds)
        )
        yield doc_id, " ".join(retained_words), n_removed_sentences, len(
            removed_positions
        )


def collect_normalized_rows(df):
    return [
        (doc_id, " ".join((text or "").split()), *counts)
        for doc_id, text, *counts in collect_tuples(df)
    ]


def test_query_keeps_only_first_occurrence_of_each_passage(spark, corpus):
    actual = collect_normalized_rows(queries.deduplicated_passages(spark, corpus))
    assert_same_rows(
        actual, expected_deduplicated_rows(read_stored_rows(corpus), PassageRule())
    )


@pytest.mark.parametrize("clause_words", [9, 2])
@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_matches_reference_on_highly_repetitive_texts(
    spark, monkeypatch, broadcast_bytes, clause_words
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    rule = PassageRule(sentences=3, words=6, words_alone=9, clause_words=clause_words)
    sentences = [
        f"{f'w{i} ' * (i % 5)}end{i}{rng.choice(['. ', '!  ', chr(10)])}"
        for i in range(9)
    ]
    texts = ["".join(rng.choices(sentences, k=rng.randrange(25))) for _ in range(80)]
    rows = [(rng.choice([None, *range(60)]), text) for text in texts]
    actual = collect_normalized_rows(
        remove_repeated_passages(make_documents_df(spark, rows + rows[:5]), rule)
    )
    assert_same_rows(actual, expected_deduplicated_rows(rows + rows[:5], rule))


def test_removes_only_duplicates_and_preserves_surrounding_whitespace(spark):
    passage = generate_text(56, "shared")
    rewrapped = passage.replace(". ", ".\n").replace(" ", "  ")
    texts = [
        f" {passage} ",
        f"  Own. {rewrapped}\nMore.\n",
        f"Mine.  {passage} Too.",
        passage,
    ]
    texts += [None, "Yes. No. Yes. Fine.", "Yes. No. Yes. Fine."]
    assert column(
        remove_repeated_passages(make_documents_df(spark, texts)), "text"
    ) == [
        f" {passage} ",
        "  Own.\nMore.\n",
        "Mine.  Too.",
        "",
        *texts[4:],
    ]


@pytest.mark.parametrize("stop_share", [0, 0.02, 0.1])
def test_detects_fifty_word_duplicate_at_any_offset(spark, stop_share):
    rng = random.Random(0)

    def make_words(prefix, n):
        marks = rng.choices([".", ",", ""], [stop_share, 0.05, 1], k=n)
        return [f"{prefix}-{i}{mark}" for i, mark in enumerate(marks)]

    def make_padding(side, doc_id):
        return make_words(f"own-{side}{doc_id}", rng.randrange(40))

    passages = [make_words(f"shared{i}", 50) for i in range(100)]
    doc_words = [
        make_padding("a", i) + passage + make_padding("b", i)
        for i, passage in enumerate(passages * 2)
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, map(" ".join, doc_words))
    )
    removed = [
        set(old) - set(new.split())
        for old, new in zip(doc_words, column(result, "text"))
    ]
    assert not any(removed[:100])
    assert all(
        len(words) > 10 and words <= set(passage)
        for words, passage in zip(removed[100:], passages)
    )


@pytest.mark.parametrize("stop_share", [0, 0.02, 0.1])
def test_leaves_at_most_one_clause_at_each_end_of_duplicate(spark, stop_share):
    rng = random.Random(1)
    max_clause_words = PassageRule().clause_words

    def make_words(prefix, n):
        marks = rng.choices([".", ",", ""], [stop_share, 0.05, 1], k=n)
        return [f"{prefix}-{i}{mark}" for i, mark in enumerate(marks)]

    passages = [make_words(f"shared{i}", rng.randrange(50, 90)) for i in range(300)]
    doc_words = [
        make_words(f"a{i}", rng.randrange(40))
        + passage
        + make_words(f"b{i}", rng.randrange(40))
        for i, passage in enumerate(passages * 2)
    ]
    texts = column(
        remove_repeated_passages(make_documents_df(spark, map(" ".join, doc_words))),
        "text",
    )
    for passage, text in zip(passages, texts[len(passages) :], strict=True):
        assert set(text.split()).isdisjoint(passage[max_clause_words:-max_clause_words])


def test_removes_last_complete_clause_when_duplicate_ends_mid_sentence(spark):
    passage = [f"shared{i}{',' * (i in (15, 33, 48))}" for i in range(1, 56)]
    first, second = ([*passage, f"{prefix}1", f"{prefix}2."] for prefix in "ab")
    result = remove_repeated_passages(
        make_documents_df(spark, map(" ".join, [first, second]))
    )
    assert column(result, "text") == [" ".join(first), " ".join(second[48:])]


def test_rejects_clause_length_above_passage_length(spark):
    with pytest.raises(ValueError, match="clause_words"):
        remove_repeated_passages(
            make_documents_df(spark, []), PassageRule(words_alone=10)
        )


def test_splits_sentences_at_terminal_punctuation_and_newlines():
    sentences = [
        "Pi is 3.14 at example.com. ",
        '"Really?!" ',
        "No stop\n\n",
        "漢字。",
        "The end",
    ]
    assert split_sentences("".join(sentences)) == sentences


@given(st.text(" \n\t.!?…。\"')ab"))
def test_sentence_splitting_drops_only_leading_whitespace(text):
    assert "".join(split_sentences(text)) == text.lstrip()
    assert all(sentence.strip() for sentence in split_sentences(text))
