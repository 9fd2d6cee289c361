"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near duplicates (keeping one per group), drop documents
contaminated with benchmark data, mask secrets, and finally tokenise and pack the result.

Each stage takes a session, the previous stage's output, and the corpus folder. All but the last
preserve the input columns, including any extra ones. Null text is treated as empty and stays
null, duplicate rows pass through until the near-duplicate stage deduplicates them, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tallymap.llm.corpus import repartition_if_needed, held_out, read_corpus_table
from tallymap.llm.credentials import redact_text
from tallymap.llm.decontamination import drop_contaminated
from tallymap.llm.lexicon_learning import learn_lexicon
from tallymap.llm.packing import pack_documents
from tallymap.llm.simhash import drop_near_duplicates
from tallymap.llm.texts import configure_arrow_batch_size
from tallymap.llm.tokens import Vocabulary
from tallymap.llm.toxicity import drop_toxic
from tallymap.storage import materialize, drop_scratch_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a lexicon learned from the training labels."""
    configure_arrow_batch_size(spark)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out())
    return drop_toxic(docs, learn_lexicon(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group. Empty texts form one group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and their linked parts, and update ``n_chars`` for redacted documents."""
    redacted = redact_text()
    n_chars = coalesce(length(redacted), "n_chars")
    return docs.withColumns({"text": coalesce(redacted, "text"), "n_chars": n_chars})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a 2,048-token sequence."""
    configure_arrow_batch_size(spark)
    return pack_documents(docs, Vocabulary.default())


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is materialized to shared storage and kept until the next stage completes.
    """
    docs = repartition_if_needed(read_corpus_table(spark, sf_dir, "documents"))
    scratch_tables = []
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        drop_scratch_tables(*scratch_tables)
        scratch_tables = [docs]
    return docs
