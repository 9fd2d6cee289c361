"""Table and file system helpers for storage shared by all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. This truncates their
lineage, lets them survive executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from contextlib import closing
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymap-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage, for use when the caller gives no output path."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table that lasts until the application exits."""
    path = _new_scratch_path(rows.sparkSession, purpose)
    table = write_table(rows, path)
    _scratch_paths[table] = path
    return table


def materialize_bucketed(rows: DataFrame, key: str, purpose: str) -> DataFrame:
    """Like :func:`materialize`, but bucketed so that grouping by ``key`` needs no shuffle.

    Each task writes up to one file per key, so input partitions should contain few keys. The table
    is dropped from the session catalog before this function returns.
    """
    spark = rows.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    path = _new_scratch_path(spark, purpose)
    parallelism = spark.sparkContext.defaultParallelism
    n_buckets = max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    try:
        rows.write.bucketBy(n_buckets, key).saveAsTable(
            table_name, format="parquet", path=path
        )
        table = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    _scratch_paths[table] = path
    return table


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Each must come from :func:`materialize`."""
    for table in tables:
        fs, path = _get_fs_and_path(table.sparkSession, _scratch_paths.pop(table))
        fs.delete(path, True)


def matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted full paths in ``folder`` that match the glob ``pattern``."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Fails if ``path`` already exists."""
    fs, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, matching how Spark reports file names."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _new_scratch_path(spark: SparkSession, purpose: str) -> str:
    return f"{_create_scratch_dir(spark, get_checkpoint_dir(spark))}/{purpose}-{uuid.uuid4().hex}"


@functools.lru_cache(maxsize=16)
def _create_scratch_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    scratch_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
