"""Tests for repetition metrics against brute-force n-gram counts."""

import random
import re
from collections import defaultdict

from tallymap.llm import queries
from tallymap.llm.repetition import RepetitionRules, measure_repetition
from tests.llm.corpora import (
    column,
    make_documents_df,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows


def expected_repetition_metrics(text):
    words = split_words(text)
    rules = RepetitionRules()
    n_chars = sum(map(len, words))

    def find_repeated_ngrams(n):
        starts = defaultdict(list)
        for pos in range(len(words) - n + 1):
            starts[tuple(words[pos : pos + n])].append(pos)
        return {
            ngram: positions
            for ngram, positions in starts.items()
            if len(positions) > 1
        }

    def get_covered_positions(starts, n):
        return {pos + offset for pos in starts for offset in range(n)}

    def get_char_fraction(starts, n):
        return sum(len(words[pos]) for pos in get_covered_positions(starts, n)) / max(
            n_chars, 1
        )

    def get_top_ngram_starts(ngrams):
        return ngrams.get(
            max(ngrams, key=lambda g: (len(ngrams[g]), len("".join(g))), default=0), []
        )

    def get_duplicate_starts(ngrams):
        return [pos for starts in ngrams.values() for pos in starts[1:]]

    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    fractions = [
        len(duplicate_lines) / max(len(lines), 1),
        sum(map(len, split_words(" ".join(duplicate_lines)))) / max(n_chars, 1),
        *(
            get_char_fraction(get_top_ngram_starts(find_repeated_ngrams(n)), n)
            for n in rules.top_grams
        ),
        *(
            get_char_fraction(get_duplicate_starts(find_repeated_ngrams(n)), n)
            for n in rules.repeated_grams
        ),
    ]
    n_repeated = len(
        get_covered_positions(
            [pos for starts in find_repeated_ngrams(8).values() for pos in starts], 8
        )
    )
    base_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    passed = not base_failed and all(
        value <= limit for value, limit in zip(fractions, rules.limits().values())
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(duplicate_lines),
        n_repeated,
        base_failed,
        passed,
        *fractions,
    )


def test_query_computes_metrics_for_every_document(spark, corpus):
    expected = [
        (doc_id, *expected_repetition_metrics(text))
        for doc_id, text in read_stored_rows(corpus)
    ]
    assert_same_rows(
        queries.repetition_quality(spark, corpus).drop("exceeded"), expected
    )


def test_matches_reference_on_highly_repetitive_texts(spark):
    rng, fragments = random.Random(0), ["a ", "a ", "bb ", "é#\t", "\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    metrics_df = measure_repetition(make_documents_df(spark, texts)).drop(
        "text", "exceeded"
    )
    assert_same_rows(
        metrics_df,
        [(i, *expected_repetition_metrics(text)) for i, text in enumerate(texts)],
    )


def test_reports_exceeded_thresholds(spark):
    slogan = " ".join(f"unbeatable bargains {i}" for i in range(12))
    lines = "\n".join([generate_text(200, 0), "ok", "ok", "ok"])
    metrics_df = measure_repetition(
        make_documents_df(spark, [generate_text(200, 0), slogan, lines])
    )
    assert column(metrics_df, "base_failed") == [False, False, False]
    assert column(metrics_df, "exceeded") == [
        [],
        ["top_2gram_share"],
        ["dup_line_share"],
    ]
    assert column(metrics_df, "kept") == [True, False, False]
