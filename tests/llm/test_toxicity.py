"""Tests for toxicity scoring. The offensive sentences in this file are synthetic."""

import zlib

import pytest

from tallymap.llm import queries
from tallymap.llm.folding import folded_words
from tallymap.llm.lexicon_learning import learn_lexicon
from tallymap.llm.toxicity import THRESHOLD, Lexicon, matches, score_toxicity
from tallymap.session import create_small_dataframe
from tests.llm.corpora import (
    column,
    make_documents_df,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import assert_same_rows, collect_tuples

LEXICON = Lexicon(
    {"idiot": 0.9, "loser": 0.5, "scum": 0.8, "shut up": 0.4}, ["pond scum"]
)
HOMOGLYPH_VARIANTS = ["іdіоt", "ＩＤＩＯＴ", "𝐢𝐝𝐢𝐨𝐭", "id\N{ZERO WIDTH SPACE}iot"]


def find_terms(text, lexicon=LEXICON):
    return [term for term, _ in matches(folded_words(text), lexicon.automaton())]


def make_labelled_corpus():
    """Return rows and labels with a synthetic insult in every fourth text, plus toxic near-duplicates."""
    texts = [
        f"{generate_text(80, i)} {'grobnik grobnik' * (i % 4 == 0)}" for i in range(120)
    ]
    texts += [f"{generate_text(80, 'copied')} bystander grobnik {i}" for i in range(30)]
    return list(enumerate(texts)), [
        (i, 1, int("grobnik" in t)) for i, t in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "text", ["IDIOT", "you idiot!!", "1d10t", "id!ot", *HOMOGLYPH_VARIANTS]
)
def test_matches_obfuscated_spellings(text):
    assert find_terms(text) == ["idiot"]


def test_normalizes_symbols_to_letters_only_within_words():
    assert find_terms("1o$er, $cum and loser$$$") == ["loser", "scum", "loser"]
    assert folded_words("Room 455 costs $10!") == ["room", "455", "costs", "10"]


def test_matches_every_occurrence_of_whole_words_and_phrases():
    assert find_terms("idiotic closer scumble") == []
    assert find_terms("Shut,\n up idiot idiot") == ["shut up", "idiot", "idiot"]
    assert find_terms("idiot", Lexicon({}, [])) == []


def test_allowlisted_phrase_suppresses_only_contained_matches():
    assert find_terms("P0nd scum is green") == []
    assert find_terms("scum pond scum scum") == ["scum", "scum"]


def test_scores_decrease_with_text_length_and_increase_with_term_weight(spark):
    texts = [
        "you idiot",
        "you loser",
        f"{generate_text(5_000, 0)} idiot",
        generate_text(20, 0),
        "",
        None,
    ]
    scored_df = score_toxicity(make_documents_df(spark, texts), LEXICON)
    strong, mild, diluted, *clean = column(scored_df, "score")
    assert 1 > strong > mild > THRESHOLD > diluted > clean[0] > 0
    assert len(set(clean)) == 1


def test_learns_toxic_term_but_not_other_words_in_near_duplicates(spark):
    rows, labels = make_labelled_corpus()
    labels = create_small_dataframe(
        spark, labels, "doc_id bigint, quality int, toxic int"
    )
    lexicon = learn_lexicon(
        make_documents_df(spark, rows), labels, Lexicon({"idiot": 0.9, "ba": 0.9})
    )
    assert lexicon.weights["grobnik"] > 0.99
    assert lexicon.weights["idiot"] == 0.9
    assert not {"bystander", "ba"} & set(lexicon.weights)
    assert (
        learn_lexicon(make_documents_df(spark, rows), labels.filter("toxic = 0"))
        == Lexicon()
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    rows, labels = make_labelled_corpus()
    flipped_labels = [
        (doc_id, 0, toxic ^ (zlib.crc32(b"%d" % doc_id) % 3 == 1))
        for doc_id, _, toxic in labels
    ]
    original_dir, flipped_dir = (
        write_corpus(
            tmp_path_factory.mktemp("labelled"), documents=rows, labels=label_rows
        )
        for label_rows in (labels, flipped_labels)
    )
    expected = collect_tuples(queries.toxicity_scores(spark, original_dir))
    assert_same_rows(queries.toxicity_scores(spark, flipped_dir), expected)


def test_held_out_documents_are_classified_accurately(spark, data_dir):
    label_by_id = dict(read_stored_rows(data_dir, "labels", ["doc_id", "toxic"]))
    scores = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1 for row in scores
    )
    outcomes = [
        (label_by_id[r.doc_id], r.predicted)
        for r in scores
        if r.held_out and r.doc_id in label_by_id
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * outcomes.count((0, 0))
