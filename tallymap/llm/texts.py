"""Utilities for processing text with NumPy and Arrow in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymap.functions.columns import quoted

CHUNK_BYTES = 1 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BYTES_HELD_FOR_SUMMING = 16 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    By default a batch may hold 64 MB of text, and both the JVM and Python keep several off-heap
    copies of it. Call this once per application; it does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def sanitised_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def text_hash() -> Column:
    """Hash the sanitised text to distinguish different texts that share a ``doc_id``."""
    return xxhash64(sanitised_text()).alias("text_key")


def document_key(text_hash_col: Column | str = "text_key") -> Column:
    """Build a null-safe join key from ``doc_id`` and the text hash."""
    return F.struct("doc_id", text_hash_col).alias("document")


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select the document key and nest each row in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(text_hash()), F.struct("*").alias("row"))


def per_text(
    batch_fn: Callable[[pa.Array], Mapping[str, Any]],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Run ``batch_fn`` (texts to columns) as an Arrow UDF that returns a ``schema_ddl`` struct."""
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    def apply_in_chunks(texts):
        results = (
            batch_fn(texts[row_slice]) for row_slice in chunks(texts, chunk_bytes)
        )
        return pa.concat_batches(
            pa.record_batch(r, schema=schema) for r in results
        ).to_struct_array()

    return arrow_udf(apply_in_chunks, return_type)(sanitised_text())


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name."""
    field_names = {
        name.lower() for name in docs.select(struct).schema[0].dataType.names
    }
    retained_cols = [name for name in docs.columns if name.lower() not in field_names]
    temp_names = [f"column_{i}" for i in range(len(retained_cols))]
    renamed = docs.select(*map(quoted, retained_cols), struct).toDF(
        *temp_names, "added"
    )
    return renamed.select(
        *(col(temp).alias(name) for temp, name in zip(temp_names, retained_cols)),
        "added.*",
    )


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive row slices of at most ``chunk_bytes``, excluding each one's first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    boundaries = (np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1).tolist()
    return [
        slice(start, stop) for start, stop in pairwise([0, *boundaries, len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their ``text`` column, using :func:`chunks`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunks(batch["text"], chunk_bytes)
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and return (text indices, words), without empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(pc.binary_length(words), 0)
    return pc.list_parent_indices(word_lists).filter(
        is_non_empty
    ).to_numpy(), words.filter(is_non_empty)


def shingles[Word](words: Sequence[Word], length: int) -> Iterator[tuple[Word, ...]]:
    """Return all n-grams of ``length`` words. A shorter, non-empty input yields one shingle."""
    return zip(
        *(islice(words, offset, None) for offset in range(min(length, len(words))))
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_characters(
    code_points: np.ndarray, char_to_int: Callable[[str], int]
) -> np.ndarray:
    """Map each code point through ``char_to_int``, calling it once per distinct character."""
    lookup_table = np.bincount(code_points).astype(np.uint32)
    distinct_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_points] = [
        char_to_int(chr(point)) for point in distinct_points
    ]
    return lookup_table.take(code_points)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with a bijective mixing function."""
    mixed = (values.astype(np.uint64) + 1) * ODD_MULTIPLIER
    mixed ^= mixed >> 32
    mixed *= ODD_MULTIPLIER
    return mixed ^ mixed >> 29


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def group_by_text(
    text_indices: np.ndarray, values: pa.Array, n_texts: int
) -> pa.ListArray:
    """Group values into one list per text. The values must be sorted by text index."""
    offsets = np.searchsorted(text_indices, np.arange(n_texts + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def partial_sums(
    counts: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum column ``n`` by key within a partition, flushing the sums when the buffer fills."""

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(keys, use_threads=False)
        return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    return merge_partition_counts(counts, sum_by_key)


def merge_partition_counts(
    counts: Iterable[pa.Table], merge_fn: Callable[[list[pa.Table]], pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts like :func:`partial_sums`, combining tables with ``merge_fn``."""
    buffer: list[pa.Table] = []
    for table in counts:
        buffer.append(table)
        if sum(part.nbytes for part in buffer) > 2 * _BYTES_HELD_FOR_SUMMING:
            buffer = [merge_fn(buffer)]
            if buffer[0].nbytes > _BYTES_HELD_FOR_SUMMING:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_fn(buffer).to_batches()
    buffer.clear()
    pa.default_memory_pool().release_unused()
