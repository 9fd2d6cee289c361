"""Learn a toxicity lexicon from labelled documents in any language.

A word's weight is the posterior probability that it is abusive, given how many toxic and clean
examples contain it. An abusive word multiplies a document's odds of being toxic; other words have
no effect. Examples are deduplicated, since otherwise every rare word in a repeated toxic example
would look abusive.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    exp,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from tallymap.functions.splits import uniform
from tallymap.llm.folding import folded_phrase, folded_words
from tallymap.llm.texts import per_text, shingles, sanitised_text
from tallymap.llm.toxicity import Lexicon, log_match_density
from tallymap.session import create_small_dataframe
from tallymap.storage import materialize

MAX_EXAMPLES = 30_000
MAX_TERMS = 50_000

ABUSIVE_WORD_PRIOR = 0.001
ABUSIVE_WORD_ODDS_RATIO = 80
MIN_WEIGHT = 0.2

_MAX_TERM_LENGTH = 64
_SKETCH_SIZE = 8
_SHINGLE_WORDS = 5
_TEXT_FEATURES_SCHEMA = "n_words bigint, terms array<struct<term: string, times: int>>, sketch array<bigint>"


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Return ``base_lexicon`` extended with terms learned from ``labels.toxic`` and recalibrated.

    At most ``max_examples`` labelled documents are sampled by a hash of their id, and at most
    ``max_terms`` words are learned. Labels other than 0 and 1 are ignored, and an id with both is
    treated as toxic. If either class has no examples, ``base_lexicon`` is returned unchanged.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    label_counts = dict(examples.groupBy("toxic").count().collect())
    if len(label_counts) < 2:
        return base_lexicon

    base_weights = {
        folded_phrase(term): weight for term, weight in base_lexicon.weights.items()
    }
    priors = create_small_dataframe(
        docs.sparkSession, base_weights.items(), "term string, prior double"
    )
    prior = least(coalesce("prior", lit(ABUSIVE_WORD_PRIOR)), lit(0.99))
    evidence = _log_likelihood_ratio(label_counts[1] / label_counts[0]).alias(
        "evidence"
    )
    occurrences = examples.select("doc_id", evidence, inline("terms"))
    terms = materialize(
        occurrences.groupBy("term")
        .agg(F.sum("evidence").alias("total"), F.min("evidence").alias("weakest"))
        .join(broadcast(priors), "term", "left")
        .withColumn("log_odds", F.round(log(prior / (1 - prior)) + col("total"), 6))
        .filter(
            isnotnull("prior")
            | (_term_weight(expr("log_odds - least(weakest, 0)")) > 0)
        )
        .orderBy(isnull("prior"), desc("log_odds"), "term")
        .limit(max_terms + len(base_weights))
        .select("term", "log_odds"),
        "terms",
    )
    weights = base_weights | dict(
        terms.select("term", _term_weight(col("log_odds"))).collect()
    )

    # Use leave-one-out weights so each example is scored like an unseen document.
    leave_one_out_score = _term_weight(expr("log_odds - evidence")) * col("times")
    matched = occurrences.join(broadcast(terms), "term")
    totals = matched.groupBy("doc_id").agg(F.sum(leave_one_out_score).alias("total"))
    scored = examples.join(broadcast(totals), "doc_id", "left")
    columns = scored.select(zeroifnull("total"), "n_words", "toxic").toArrow().columns
    total, n_words, toxic = (column.to_numpy() for column in columns)
    intercept, slope = _fit_logistic_calibration(
        log_match_density(total, n_words), toxic, base_lexicon
    )
    nonzero_weights = {term: weight for term, weight in weights.items() if weight}
    return replace(
        base_lexicon, weights=nonzero_weights, intercept=intercept, slope=slope
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return word counts for a bounded sample of labelled texts, with near-duplicates removed."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    sample_key = uniform(["doc_id"], "lexicon examples")
    sampled_labels = (
        valid_labels.filter(sample_key * valid_labels.count() < 2 * max_examples)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    features = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(sanitised_text()).alias("text"))
        .select(
            "doc_id",
            "toxic",
            per_text(_extract_text_features, _TEXT_FEATURES_SCHEMA).alias("words"),
        )
        .select("doc_id", "toxic", "words.*"),
        "examples",
    )
    sketches = features.select("doc_id", explode("sketch").alias("shingle"))
    first_occurrences = sketches.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"))
    novel_shingle_counts = materialize(
        first_occurrences.groupBy("doc_id").count(), "originals"
    )
    return features.join(broadcast(novel_shingle_counts), "doc_id").filter(
        "2 * count > size(sketch)"
    )


def _extract_text_features(texts: pa.Array) -> dict[str, list]:
    features = {"n_words": [], "terms": [], "sketch": []}
    for words in map(folded_words, texts.to_pylist()):
        encoded_shingles = (
            " ".join(shingle).encode() for shingle in shingles(words, _SHINGLE_WORDS)
        )
        hashes = {
            xxhash.xxh3_64_intdigest(shingle) >> 1 for shingle in encoded_shingles
        }
        counts = Counter(word for word in words if len(word) <= _MAX_TERM_LENGTH)
        features["n_words"].append(len(words))
        features["terms"].append(list(counts.items()))
        features["sketch"].append(heapq.nsmallest(_SKETCH_SIZE, hashes))
    return features


def _log_likelihood_ratio(toxic_odds: float) -> Column:
    """Return an example's contribution to the log-odds that a word it contains is abusive."""
    clean_log_ratio = math.log(
        (1 + toxic_odds) / (1 + ABUSIVE_WORD_ODDS_RATIO * toxic_odds)
    )
    return col("toxic") * math.log(ABUSIVE_WORD_ODDS_RATIO) + clean_log_ratio


def _term_weight(log_odds: Column) -> Column:
    probability = 1 / (1 + exp(-log_odds))
    return when(probability >= MIN_WEIGHT, probability).otherwise(0.0)


def _fit_logistic_calibration(
    log_densities: np.ndarray, labels: np.ndarray, base_lexicon: Lexicon
) -> tuple[float, float]:
    """Fit a logistic regression, regularised towards the base coefficients to keep it finite."""
    design_matrix = np.column_stack([np.ones(len(labels)), log_densities])
    coefs = prior_coefs = np.array([base_lexicon.intercept, base_lexicon.slope])
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design_matrix @ coefs))
        gradient = design_matrix.T @ (probs - labels) + coefs - prior_coefs
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs - step / max(1, 2 * np.abs(step).max())
    return round(float(coefs[0]), 6), round(max(float(coefs[1]), 0.0), 6)
