"""Predefined queries that run each text operator on a corpus with its production configuration.

Each takes a session and a directory with the :mod:`~tallymap.llm.corpus` tables. Models are trained
on a subset of the documents and applied to all; ``held_out`` flags those excluded from training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from tallymap.llm import context_mixing, language, personal_data, toxicity, word_counts
from tallymap.llm.corpus import repartition_if_needed, held_out, read_corpus_table
from tallymap.llm.credentials import CERTAIN_KINDS, scan_secrets
from tallymap.llm.decontamination import compute_benchmark_overlap
from tallymap.llm.lexicon_learning import learn_lexicon
from tallymap.llm.packing import pack_documents
from tallymap.llm.personal_data_examples import generate_labelled_examples
from tallymap.llm.repeated_passages import remove_repeated_passages
from tallymap.llm.repetition import measure_repetition
from tallymap.llm.simhash import near_duplicate_groups
from tallymap.llm.spans import span_summary_columns
from tallymap.llm.texts import document_key, configure_arrow_batch_size, text_hash
from tallymap.llm.tokens import Vocabulary
from tallymap.session import run_concurrently
from tallymap.storage import materialize


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's certain secret counts by kind, spans and linked credential count."""
    scanned = scan_secrets(_documents(spark, data_dir))
    n_credentials = size("credentials").cast("long").alias("n_credentials")
    return scanned.select("doc_id", *span_summary_columns(CERTAIN_KINDS), n_credentials)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its log10 probability by word counts (``base_score``) and by context mixing."""
    docs = _documents(spark, data_dir)
    is_held_out = held_out(folds=7, fold=2)
    predictors, counts = run_concurrently(
        spark,
        lambda: context_mixing.train_predictors(docs.filter(~is_held_out)),
        lambda: word_counts.count_words(docs.filter(~is_held_out)),
    )
    # Score separately: one stage with both models would keep two Python workers alive per core.
    keyed_docs = docs.select("*", text_hash())
    code_lengths = context_mixing.with_code_lengths(keyed_docs, predictors)
    doc_scores = code_lengths.select(
        document_key(), "log10_probability", "bits_per_byte"
    )
    mixing_scores, unigram_scores = run_concurrently(
        spark,
        lambda: materialize(doc_scores.dropDuplicates(["document"]), "code-lengths"),
        lambda: word_counts.compute_unigram_scores(keyed_docs, counts).select(
            "*", document_key()
        ),
    )
    return unigram_scores.join(mixing_scores, "document").select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        lit(counts.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal, and its group of near duplicates."""
    groups = near_duplicate_groups(_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, using a lexicon learned from the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    lexicon = learn_lexicon(read_corpus_table(spark, data_dir, "documents"), labels)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(_documents(spark, data_dir), lexicon)
    return scored.select("doc_id", held_out(), "score", predicted, "n_matches")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, with a summary of the matched items."""
    docs = repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and match score."""
    docs = _documents(spark, data_dir, "lang")
    filters = language.fit_bloom_filters(docs.filter(~held_out()))
    predictions = language.identify_languages(docs, filters)
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line and n-gram repetition metrics, and whether it is kept."""
    metrics = measure_repetition(_documents(spark, data_dir)).drop("text")
    return metrics.withColumn("exceeded", array_join("exceeded", ","))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its certain personal data by kind, and all spans with the tagger's."""
    tagger = personal_data.train_tagger(generate_labelled_examples(spark))
    scanned = personal_data.find_personal_data(_documents(spark, data_dir), tagger)
    return scanned.select("doc_id", *span_summary_columns(personal_data.PII_PATTERNS))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenised documents into 2,048-token sequences and return each chunk's position."""
    return pack_documents(_documents(spark, data_dir), Vocabulary.default())


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicate passages, and counts of what was removed."""
    return remove_repeated_passages(_documents(spark, data_dir))


def _documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *more
    )
    return repartition_if_needed(docs)
