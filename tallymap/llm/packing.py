"""Pack tokenised documents into training sequences without unnecessary splits.

Only documents longer than a sequence are split. Full-length chunks already form complete
sequences, and the remaining chunks are packed by :mod:`~tallymap.llm.bin_completion`. Chunks are
hash-partitioned into shards of bounded size, which have similar length distributions and are
packed independently. The overhead is about one partially filled sequence per shard.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallymap.llm import bin_completion
from tallymap.llm.tokens import Vocabulary, tokenise_into_chunks
from tallymap.storage import materialize

MAX_SEQUENCE_LENGTH = 2048
CHUNKS_PER_SHARD = 20_000

_CHUNK_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32", "row_no"]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    chunks_per_shard: int = CHUNKS_PER_SHARD,
    with_ids: bool = False,
) -> DataFrame:
    """Assign each chunk from :func:`~tallymap.llm.tokens.tokenise_into_chunks` to a sequence.

    ``sequence_id`` is arbitrary and ``offset`` runs from 0 without gaps. Duplicate rows and rows
    with null ids are all packed, and equal-length chunks are assigned in document id order.
    Other columns are ignored, and empty input returns no rows.

    Packing shuffles only lengths and checksums; ``with_ids`` joins the token ``ids`` back
    afterwards, as required by :func:`assemble_sequences`.
    """
    chunks = tokenise_into_chunks(docs, vocabulary, capacity, with_ids)
    # Materialize immediately so the generated row ids stay stable across task retries.
    chunks = materialize(
        chunks.withColumn("row_no", monotonically_increasing_id()), "pieces"
    )
    n_shards = max(1, -(-chunks.count() // chunks_per_shard))
    metadata = chunks.select(_CHUNK_COLUMNS)
    sharded = metadata.withColumn("shard", pmod(xxhash64("row_no"), lit(n_shards)))
    schema = f"{metadata.schema.toDDL()}, sequence_id bigint, offset bigint"
    packed = sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity), schema
    )
    if with_ids:
        packed = packed.join(chunks.select("row_no", "ids"), "row_no")
    return packed.drop("row_no")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the token ``ids`` and chunk ``doc_ids`` and ``offsets`` for each ``sequence_id``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select("sequence_id", flatten("pieces.ids"), "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    shard = shard.sort_by([(name, "ascending") for name in _CHUNK_COLUMNS])
    lengths = shard["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row_idx in reversed(range(len(shard))):
        rows_by_length[lengths[row_idx]].append(row_idx)
    sequence_ids, offsets = np.empty((2, len(shard)), np.int64)
    first_id = shard["shard"][0].as_py() << 32
    for sequence_id, sizes in enumerate(
        bin_completion.pack(lengths, capacity), first_id
    ):
        for size, offset in zip(sizes, accumulate(sizes, initial=0)):
            row_idx = rows_by_length[size].pop()
            sequence_ids[row_idx], offsets[row_idx] = sequence_id, offset
    packed = shard.drop_columns("shard").append_column("sequence_id", [sequence_ids])
    return packed.append_column("offset", [offsets])
