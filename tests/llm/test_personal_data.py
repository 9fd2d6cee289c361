"""Tests for PII detection. All names, numbers and addresses in this file are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymap.llm import personal_data_examples, queries
from tallymap.llm.crf import CONTEXT_WINDOW, SequenceBatch, Crf
from tallymap.llm.personal_data import find_spans, redact_text, train_tagger
from tallymap.llm.personal_data_examples import generate_labelled_examples
from tallymap.session import create_small_dataframe
from tests.llm.corpora import column, make_documents_df, generate_text, read_stored_rows
from tests.support import assert_same_rows, collect_tuples


def extract_digits(value):
    return re.findall("[0-9]", value)


def passes_luhn(value):
    doubled = (
        str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(map(int, "".join(doubled))) % 10 == 0
    )


HIGH_CONFIDENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_high_confidence_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_PATTERNS.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_labelled_examples(spark))


@pytest.fixture(scope="module")
def small_field():
    """Return a random three-tag CRF, a batch of four sequences and a brute-force path scorer."""
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 3])
    crf = Crf(
        rng.normal(size=(2 * CONTEXT_WINDOW + 1, 6, 3)) / 3, rng.normal(size=(3, 3))
    )
    batch = SequenceBatch.of(rng.integers(3, size=(2, 12)) + [[0], [3]], lengths)

    def score_paths(model):
        offsets = range(-CONTEXT_WINDOW, CONTEXT_WINDOW + 1)
        context = [np.roll(batch.features, -offset, axis=1) for offset in offsets]
        scores = sum(
            weights[features].sum(axis=0)
            for weights, features in zip(model.weights, context)
        )
        for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
            paths = product(range(3), repeat=len(emissions))
            yield {
                p: (emissions[range(len(p)), p] + model.moves[(0, *p[:-1]), p]).sum()
                for p in paths
            }

    return crf, batch, score_paths


def test_query_counts_and_hashes_high_confidence_spans(spark, corpus):
    expected = []
    for doc_id, text in read_stored_rows(corpus):
        spans = find_high_confidence_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_PATTERNS
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    actual = collect_tuples(queries.personal_data_scan(spark, corpus))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert sum(bool(row[-1]) != any(row[1:5]) for row in actual) <= 0.002 * len(actual)


FRAGMENTS = ["a", "@", ".", "b.c", " ", "-", "+1", "(", "é"]
FRAGMENTS += ["0.", "256", "555", "4111 ", "1111" * 3]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_detects_high_confidence_spans_in_any_context(tagger, text):
    (spans,) = find_spans(pa.array([text]), tagger)
    assert [span[:3] for span in spans if span.certain] == find_high_confidence_spans(
        text
    )


def test_scans_very_long_tokens_in_one_pass(tagger):
    text = f"{'a' * 500_000} {'7' * 500_000} {'0' * 9_000}1.2.3.4 jo@example.com"
    (spans,) = find_spans(pa.array([text]), tagger)
    assert [span.kind for span in spans if span.certain] == ["email", "ip"]


def test_preserves_span_offsets_across_text_chunks(tagger):
    line = f"{generate_text(400, 0)} Ask Dr. Tovi Marlock about it.\n"
    name_start = line.index("Tovi")
    expected = [
        (name_start + i * len(line), name_start + i * len(line) + 12)
        for i in range(1_200)
    ]
    assert [span[1:3] for span in tagger.tag(["", line * 1_200])[1]] == expected


def test_viterbi_finds_highest_scoring_path(small_field):
    crf, batch, score_paths = small_field
    best_tags = [
        tag for scores in score_paths(crf) for tag in max(scores, key=scores.get)
    ]
    assert crf.decode(batch).tolist() == best_tags


def test_gradient_matches_finite_difference(small_field):
    crf, batch, score_paths = small_field
    rng = np.random.default_rng(1)
    true_paths = [(1, 2, 0), (1,), (0, 0, 1, 2, 2), (2, 1, 1)]
    direction = [rng.normal(size=param.shape) for param in crf]

    def loss(step):
        scores = score_paths(
            Crf(*(param + step * delta for param, delta in zip(crf, direction)))
        )
        return sum(
            np.logaddexp.reduce([*s.values()]) - s[p]
            for s, p in zip(scores, true_paths)
        )

    slope = sum(
        map(np.vdot, crf.gradient(batch, np.concatenate(true_paths)), direction)
    )
    assert slope == pytest.approx((loss(1e-6) - loss(-1e-6)) / 2e-6, rel=1e-5)


def test_unseen_examples_are_tagged_accurately(spark, tagger):
    texts, labels = zip(*collect_tuples(generate_labelled_examples(spark, 500, seed=1)))
    expected = {(i, *span.values()) for i, spans in enumerate(labels) for span in spans}
    predicted = {
        (i, *span[:3]) for i, spans in enumerate(tagger.tag(texts)) for span in spans
    }
    assert len(expected & predicted) > 0.97 * max(len(expected), len(predicted))


def test_redacts_context_dependent_pii(spark, tagger):
    texts = [
        "😀 Dear Änne Quillby, please call (555) 010-0199 or visit us at 12 Nowhere Street.",
        "My name is Tovi Marlock and I was born on 03/04/1985.\nMail tovi@example.com",
        f"The Grand Harbour Company was founded on 1875-06-14. {generate_text(300, 0).title()}",
    ]
    redacted_df = make_documents_df(spark, texts).withColumn(
        "text", redact_text(tagger, "*")
    )
    assert column(redacted_df, "text") == [
        "😀 Dear *, please call * or visit us at *.",
        "My name is * and I was born on *.\nMail *",
        None,
    ]


def test_detects_high_confidence_spans_with_empty_or_invalid_training_data(spark):
    invalid_rows = [
        (None, None),
        ("ab", [None, ("x", None, 1), (None, 0, 1), ("x", 5, 9), ("x", 1, 0)]),
    ]
    for rows in ([], invalid_rows):
        untrained_tagger = train_tagger(
            create_small_dataframe(spark, rows, personal_data_examples.SCHEMA)
        )
        actual = find_spans(pa.array(["ab jo@example.com", ""]), untrained_tagger)
        assert list(actual) == [[("email", 3, 17, True)], []]
