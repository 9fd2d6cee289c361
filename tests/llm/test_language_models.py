"""Test the context-mixing language model and its unigram baseline."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tallymap import storage
from tallymap.llm import bit_mixer, context_mixing, queries
from tallymap.llm.bit_mixer import (
    Lanes,
    Predictors,
    code_lengths,
    count_ngrams,
    build_lanes,
)
from tallymap.llm.context_mixing import (
    ContextModel,
    train_predictors,
    with_code_lengths,
)
from tallymap.llm.word_counts import count_words, compute_unigram_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    column,
    make_documents_df,
    generate_text,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows

TRAINING_TEXTS = [generate_text(400, seed).lower() for seed in range(40)]


def expected_unigram_scores(rows, train_rows):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(math.log10((n + 1) / total) for n in token_counts)
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


def build_predictors(texts):
    counts = Counter()
    for lanes in build_lanes(texts):
        counts.update(dict(zip(*(array.tolist() for array in count_ngrams(lanes)))))
    return Predictors.from_counts(
        np.array(list(counts)), np.array(list(counts.values()))
    )


def iter_context_byte_pairs(text):
    padded = bytes(5) + text + bit_mixer.END_OF_TEXT
    for pos in range(5, len(padded)):
        yield from (
            (padded[pos - order : pos], padded[pos]) for order in bit_mixer.ORDERS
        )


def encode_ngram(context, byte):
    return int.from_bytes(bytes([byte, *context, 1]), "little")


@pytest.fixture(scope="module")
def predictors():
    return build_predictors(text.encode() for text in TRAINING_TEXTS)


def compute_code_lengths(texts, predictors):
    lanes = Lanes.of(list(enumerate(texts)))
    return code_lengths(lanes, predictors)[np.argsort(lanes.text_no)]


def test_query_fits_word_counts_on_training_split_only(spark, corpus):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    rows = read_stored_rows(corpus)
    scores = queries.language_model_scores(spark, corpus).toArrow()
    train_rows = [row for row in rows if not is_held_out(row[0])]
    actual = scores.select(["doc_id", "n_tokens", "n_known", "base_score"])
    assert_same_rows(actual, expected_unigram_scores(rows, train_rows))
    n_train_tokens = sum(len(split_words(text)) + 1 for _, text in train_rows)
    for row in scores.to_pylist():
        assert (row["held_out"], row["train_tokens"]) == (
            is_held_out(row["doc_id"]),
            n_train_tokens,
        )
        assert -math.inf < row["score"] < 0


def test_query_scores_each_row_once_with_one_python_worker_per_task(
    spark, monkeypatch, capsys
):
    def explain_and_write(df, path, write_table=storage.write_table):
        df.explain()
        return write_table(df, path)

    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "b c d"),
        (None, "e"),
        (None, None),
        (None, ""),
        (3, "a b"),
    ]
    docs = make_documents_df(spark, rows)
    train = partial(train_predictors, max_frequent_grams=0)
    model = train(docs.filter(~queries.held_out(folds=7, fold=2)))
    expected = with_code_lengths(docs, model).collect()
    monkeypatch.setattr(queries, "_documents", lambda *_: docs)
    monkeypatch.setattr(context_mixing, "train_predictors", train)
    monkeypatch.setattr(storage, "write_table", explain_and_write)
    assert_same_rows(
        queries.language_model_scores(spark, "").select("doc_id", "n_tokens", "score"),
        [
            (row.doc_id, len(split_words(row.text)) + 1, row.log10_probability)
            for row in expected
        ],
    )
    plans = capsys.readouterr().out.split("== Physical Plan ==")
    (mixing_plan,) = (plan for plan in plans if "FlatMapCoGroupsInArrow" in plan)
    assert "ArrowEvalPython" not in mixing_plan


@pytest.mark.parametrize("max_frequent_words", [0, 20])
def test_joined_and_broadcast_word_counts_give_same_scores(spark, max_frequent_words):
    counts = count_words(
        make_documents_df(spark, EDGE_CASE_ROWS[::2]), max_frequent_words
    )
    assert len(counts.frequent) <= max_frequent_words
    scores = compute_unigram_scores(make_documents_df(spark, EDGE_CASE_ROWS), counts)
    assert_same_rows(
        scores, expected_unigram_scores(EDGE_CASE_ROWS, EDGE_CASE_ROWS[::2])
    )


def test_distributed_training_matches_local_training(spark, predictors):
    model = train_predictors(make_documents_df(spark, TRAINING_TEXTS))
    assert all(map(np.array_equal, model.frequent, predictors))


@pytest.mark.parametrize("bytes_held", [1 << 10, 1 << 24])
def test_partition_packs_all_ngram_counts_into_few_rows(monkeypatch, bytes_held):
    monkeypatch.setattr("tallymap.llm.texts._BYTES_HELD_FOR_SUMMING", bytes_held)
    batches = (
        pa.record_batch({"text": TRAINING_TEXTS[offset::2]}) for offset in range(2)
    )
    table = pa.Table.from_batches(context_mixing._count_partition_ngrams(batches))
    expected = Counter(
        encode_ngram(*p)
        for text in TRAINING_TEXTS
        for p in iter_context_byte_pairs(text.encode())
    )
    assert len(table) < len(expected) / 4
    actual = Counter()
    for entry in table["counts"].combine_chunks().flatten().to_pylist():
        actual[entry["gram"]] += entry["n"]
    assert actual == expected


def test_unknown_grams_returns_exactly_the_ngrams_with_unseen_contexts(predictors):
    known_contexts = {
        context
        for text in TRAINING_TEXTS
        for context, _ in iter_context_byte_pairs(text.encode())
    }
    # Synthetic prose followed by random bytes.
    text = generate_text(900, "new").encode() + random.Random(0).randbytes(500)
    actual = bit_mixer.ContextIndex(predictors).unknown_grams(next(build_lanes([text])))
    expected = {
        encode_ngram(*pair)
        for pair in iter_context_byte_pairs(text)
        if pair[0] not in known_contexts
    }
    assert sorted(actual) == sorted(expected)


def test_log_odds_depend_only_on_per_context_counts(predictors):
    pair_counts = Counter(
        pair
        for text in TRAINING_TEXTS
        for pair in iter_context_byte_pairs(text.encode())
    )
    prefix_counts = Counter()
    for (context, byte), n in pair_counts.items():
        prefix_counts.update(
            {(context, n_bits, byte >> 8 - n_bits): n for n_bits in range(9)}
        )

    def quantize_log_odds(context, n_bits, prefix):
        n_same, n_flipped = (
            prefix_counts[context, n_bits, prefix ^ flip] + bit_mixer.PSEUDO_COUNT
            for flip in (0, 1)
        )
        return max(
            -127,
            min(127, round(math.log(n_same / n_flipped) / bit_mixer.LOG_ODDS_UNIT)),
        )

    # Synthetic prose followed by random bytes.
    pairs = list(
        iter_context_byte_pairs(
            generate_text(200, "new").encode() + random.Random(0).randbytes(500)
        )
    )
    log_odds, is_confident = predictors.look_up(
        np.array([encode_ngram(*pair) for pair in pairs])
    )
    expected = [
        quantize_log_odds(context, n, byte >> 8 - n)
        for context, byte in pairs
        for n in range(1, 9)
    ]
    assert log_odds.view(np.int8).tolist() == expected
    assert is_confident.tolist() == [
        prefix_counts[pair[0], 0, 0] >= bit_mixer.MIN_CONFIDENT_COUNT for pair in pairs
    ]


def test_unrelated_contexts_grow_model_without_changing_scores(spark):
    def train_with_noise(n_chars):
        # Synthetic noise. Each text fits in one segment and shares only its initial context.
        rng = random.Random(0)
        noise = [
            "#" + "".join(rng.choices("0123456789#$%&*+<=>@", k=n_chars))
            for _ in range(10)
        ]
        return train_predictors(make_documents_df(spark, TRAINING_TEXTS + noise))

    small_model = train_with_noise(10)
    large_model = train_with_noise(15_000)
    docs = make_documents_df(spark, [generate_text(300, "unseen"), "漢字" * 3])
    expected, actual = (
        column(with_code_lengths(docs, m), "bits_per_byte")
        for m in (small_model, large_model)
    )
    assert actual == pytest.approx(expected, rel=1e-6)
    assert len(large_model.frequent.grams) > len(small_model.frequent.grams) + 150_000


@pytest.mark.parametrize("max_frequent_grams", [0, 2_000])
def test_joined_and_broadcast_contexts_give_same_scores(spark, max_frequent_grams):
    rows = [
        *EDGE_CASE_ROWS,
        (50, generate_text(8_000, "long")),
        (51, generate_text(300, "short")),
    ]
    train_df = make_documents_df(spark, rows[::2])
    docs = make_documents_df(spark, rows)
    broadcast_model = train_predictors(train_df)
    join_model = train_predictors(train_df, max_frequent_grams)
    assert broadcast_model.rare is None and not join_model.rare.isEmpty()
    assert len(join_model.frequent.grams[1:-1]) <= max_frequent_grams
    expected, actual = (
        [
            row.bits_per_byte
            for row in with_code_lengths(docs, m).sort("doc_id", "text").collect()
        ]
        for m in (broadcast_model, join_model)
    )
    assert actual == pytest.approx(expected, rel=1e-6)


def test_rare_context_join_does_not_shuffle_text(spark, capsys, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = spark.range(0, 50, 1, 2).selectExpr(
        "id AS doc_id", "concat('number ', id) AS text"
    )
    with_code_lengths(docs, train_predictors(docs, 0)).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchanges and not re.search(r"\b(text|rows?)#", " ".join(exchanges))
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_scoring_in_small_blocks_preserves_input_rows(spark, monkeypatch, set_option):
    monkeypatch.setattr(context_mixing, "_TEXT_BYTES_PER_BLOCK", 40)
    set_option("spark.sql.session.timeZone", "Asia/Tokyo")
    # The invalid UTF-8 is intentional, synthetic test data.
    text_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN string(X'6EFFC3') ELSE concat('No. ', id) END"
    extra_cols = (
        "timestamp_seconds(id) AS block",
        "map(id, array(id)) AS `a.b`",
        "NULL AS rows",
    )
    docs = spark.range(0, 40, 1, 2).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", *extra_cols
    )
    models = (
        train_predictors(docs.filter("doc_id % 3 > 0"), limit) for limit in (10**6, 20)
    )
    broadcast_scores, join_scores = (with_code_lengths(docs, model) for model in models)
    assert join_scores.dtypes == broadcast_scores.dtypes
    actual, expected = (
        df.selectExpr("* EXCEPT (text)", "hex(text)").collect()
        for df in (join_scores, broadcast_scores)
    )
    for row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert (*row[:5], row[-1]) == (*expected_row[:5], expected_row[-1])
        assert row.bits_per_byte == pytest.approx(expected_row.bits_per_byte, rel=1e-6)


@pytest.mark.parametrize(
    "before", ["", generate_text(50, "new").lower(), "over and over " * 20]
)
def test_next_byte_probabilities_sum_to_one(predictors, before):
    prefix = before.encode()
    prefix_bits, *extended_bits = compute_code_lengths(
        [prefix, *(prefix + bytes([byte]) for byte in range(256))], predictors
    )
    assert np.exp2(prefix_bits - extended_bits).sum() == pytest.approx(1, abs=1e-3)


def test_score_is_independent_of_other_texts_in_batch(predictors):
    texts = [generate_text(n, "same start").encode() for n in (3, 200, 90, 90, 700)]
    unbatched_bits = [compute_code_lengths([text], predictors)[0] for text in texts]
    assert compute_code_lengths(texts, predictors) == pytest.approx(
        unbatched_bits, rel=1e-6
    )


def test_peak_memory_is_bounded_for_many_short_texts(predictors):
    texts = [generate_text(5 + i % 9, i).encode() for i in range(70)]
    lanes = Lanes.of(list(enumerate(texts * 100)))
    tracemalloc.start()
    bits = code_lengths(lanes, predictors)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 64 * len(lanes.values)
    unbatched_bits = [compute_code_lengths([text], predictors)[0] for text in texts]
    assert bits[np.argsort(lanes.text_no)] == pytest.approx(
        unbatched_bits * 100, rel=1e-6
    )


@pytest.mark.parametrize("rate", ["MIXER_RATE", "REFINER_RATE"])
def test_online_learning_reduces_code_length(predictors, monkeypatch, rate):
    foreign_texts = [
        generate_text(1_500, "foreign", ["wy", "xo", "qui", "cha", "jey"]).encode()
    ]
    adaptive_bits = compute_code_lengths(foreign_texts, predictors)
    monkeypatch.setattr(bit_mixer, rate, 0)
    assert adaptive_bits < compute_code_lengths(foreign_texts, predictors)


def test_bits_per_byte_increases_from_repetition_to_prose_to_noise(spark, predictors):
    unseen = generate_text(600, "unseen")
    noise = "".join(random.Random(0).sample(unseen, len(unseen)))
    texts = [generate_text(10, "short") * 60, unseen, noise, unseen.upper()]
    scored = with_code_lengths(
        make_documents_df(spark, texts), ContextModel(predictors)
    )
    repeated, prose, shuffled, uppercase = column(scored, "bits_per_byte")
    assert repeated < 1 < prose < 2.4 < 4 < shuffled
    assert uppercase == pytest.approx(prose)


def test_untrained_model_uses_eight_bits_per_unseen_byte(spark):
    untrained_model = train_predictors(make_documents_df(spark, []))
    scored = with_code_lengths(make_documents_df(spark, [None, "né"]), untrained_model)
    assert column(scored, "n_bytes") == [1, 4]
    assert column(scored, "log10_probability") == pytest.approx(
        np.log10([2**-8, 2**-32])
    )
