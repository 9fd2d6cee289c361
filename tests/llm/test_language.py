"""Test language identification and check its Bloom filters against exact n-gram sets."""

import re
import string
import zlib

import numpy as np
import pytest

from tallymap.llm import queries
from tallymap.llm.language import MAX_NGRAM_ORDER, identify_languages, fit_bloom_filters
from tallymap.session import create_small_dataframe
from tests.llm.corpora import (
    column,
    make_documents_df,
    generate_text,
    read_stored_rows,
    write_corpus,
)

# Eleven synthetic languages with overlapping syllables, too many for a single-byte bitmask.
LANGUAGE_SYLLABLES = {
    f"l{i:02d}": [
        prefix + suffix
        for prefix in string.ascii_lowercase[2 * i :][:4]
        for suffix in "äoж"
    ]
    for i in range(11)
}
TRAINING_ROWS = [
    (lang, generate_text(300 + i, i, syllables))
    for i, (lang, syllables) in enumerate(LANGUAGE_SYLLABLES.items())
]


def train_filters(spark, rows, **options):
    return fit_bloom_filters(
        create_small_dataframe(spark, rows, "lang string, text string"), **options
    )


def grams(text):
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        w[i : i + n + 1]
        for w in padded
        for n in range(MAX_NGRAM_ORDER)
        for i in range(len(w) - n)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def test_predicts_language_of_held_out_documents(spark, data_dir):
    languages = dict(read_stored_rows(data_dir, columns=["doc_id", "lang"]))
    predictions = queries.language_predictions(spark, data_dir).collect()
    assert len(predictions) == len(languages)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean([r.lang_pred == languages[r.doc_id] for r in predictions if r.held_out])
        > 0.98
    )


def test_held_out_languages_are_excluded_from_training(spark, tmp_path):
    languages = ["seen", "unseen"]
    rows = [
        (i, generate_text(30, i), languages[zlib.crc32(b"%d" % i) % 3 == 1])
        for i in range(30)
    ]
    predictions = queries.language_predictions(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert set(column(predictions, "lang_pred")) == {"seen"}


def test_sparse_bloom_filters_match_exact_ngram_sets(spark):
    filters = train_filters(spark, TRAINING_ROWS)
    texts = [
        generate_text(40, "new", syllables) for syllables in LANGUAGE_SYLLABLES.values()
    ]
    texts.append(generate_text(30_000, "long", LANGUAGE_SYLLABLES["l09"]))
    vocabs = [set(grams(dict(TRAINING_ROWS)[lang])) for lang in filters.languages]
    expected = [
        [np.mean([g in vocab for g in ngrams]) for vocab in vocabs]
        for ngrams in map(grams, texts)
    ]
    assert filters.accepted_shares(texts) == pytest.approx(np.array(expected))
    predictions = identify_languages(make_documents_df(spark, texts), filters)
    assert column(predictions, "lang_pred") == [*LANGUAGE_SYLLABLES, "l09"]


def test_score_corrects_for_false_positives_of_saturated_filter(spark):
    short_text = generate_text(10, 0, ["ко", "та"])
    foreign_text = generate_text(400, 1, list("бвгджзклмнпрстоа"))
    rows = [
        ("crowded", generate_text(3_000, 0, list(string.ascii_lowercase))),
        ("small", short_text),
    ]
    filters = train_filters(spark, rows, slot_bits=13)
    ((false_hit_rate, true_hit_rate),) = filters.accepted_shares([foreign_text])
    assert false_hit_rate > true_hit_rate > 0
    assert false_hit_rate == pytest.approx(filters.false_positive_rates()[0], abs=0.15)
    assert (
        column(
            identify_languages(make_documents_df(spark, [foreign_text]), filters),
            "score",
        )[0]
        < 0.3
    )


def test_exceeding_max_languages_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="over 10 values"):
        train_filters(spark, TRAINING_ROWS, max_languages=10)


def test_ties_prefer_larger_language_and_texts_without_letters_are_undetermined(spark):
    filters = train_filters(
        spark, [("a", "same"), ("b", "same same"), (None, "same same same")]
    )
    docs = make_documents_df(spark, ["SAME", "漢字", "12 + 3 😀", "", None])
    predictions = identify_languages(docs, filters)
    assert column(predictions, "lang_pred") == ["b", "b", "und", "und", "und"]
    assert column(predictions, "score") == [1, 0, 0, 0, 0]
    assert set(
        column(identify_languages(docs, train_filters(spark, [])), "lang_pred")
    ) == {"und"}
