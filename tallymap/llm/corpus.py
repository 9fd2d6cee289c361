"""Read the Parquet tables of a text corpus and define its train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, spark_partition_id

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_if_needed(docs: DataFrame) -> DataFrame:
    """Repartition if there are fewer non-empty partitions than cores, e.g. for one small file."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = docs.select(spark_partition_id()).distinct().count()
    return docs if n_partitions >= n_cores else docs.repartition(n_cores, "doc_id")


def held_out(folds: int = 3, fold: int = 1) -> Column:
    """Flag rows in the test fold, assigned by the CRC-32 of ``doc_id`` cast to string.

    Rows with a null ``doc_id`` are never held out.
    """
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )
