"""Tokenise texts and split the token ids into chunks that fit a sequence length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallymap.llm.texts import split_batches, group_by_text, split_words, sanitised_text

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHE_BYTES = 24 << 20
_MAX_CACHED_CALLS = 1_000
_WORDS_PER_CALL = 256
_BYTES_PER_CALL = 2 << 20
_CHUNK_SCHEMA = "piece int, start bigint, length bigint, ids_crc32 bigint"


class Vocabulary(NamedTuple):
    """A serialised ``tokenizers`` definition and the end-of-document token id.

    Set ``by_word`` only if the tokenizer discards whitespace and uses no context across it, or
    between a letter and a following full stop or comma. Encodings are then cached per word.
    """

    definition: str
    end_id: int = 0
    by_word: bool = False

    @classmethod
    def default(cls, tokenizer_dir: str | None = None) -> Vocabulary:
        """Load the word-level BPE from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
        path = Path(
            tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE
        )
        return cls(path.read_text(encoding="utf-8"), by_word=True)


def tokenise_into_chunks(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int, with_ids: bool = False
) -> DataFrame:
    """Tokenise each document, append the end token and split into chunks of ``max_length`` ids.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length``,
    ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers) and, if ``with_ids`` is
    set, ``ids``. Only a document's last chunk can be shorter. A null or empty text yields one
    chunk containing just the end token. Only the driver needs the tokenizer file.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": vocabulary.definition}
    )
    encoder_cls = _CachedWordEncoder if vocabulary.by_word else _TextEncoder
    end_bytes = np.array(vocabulary.end_id, _TOKEN_ID_DTYPE).tobytes()

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A task has one core, so the tokenizer must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Python workers reuse broadcast values across tasks, which preserves the word cache.
        if "encoder" not in (state := broadcast_state.value):
            state["encoder"] = encoder_cls(state["definition"])
        for batch in split_batches(batches, _BYTES_PER_CALL):
            token_ids = [
                np.frombuffer(ids + end_bytes, _TOKEN_ID_DTYPE)
                for ids in state["encoder"](batch["text"])
            ]
            yield _build_chunk_batch(batch["doc_id"], token_ids, max_length, with_ids)
        pa.default_memory_pool().release_unused()

    schema_ddl = (
        f"{docs.select('doc_id').schema.toDDL()}, {_CHUNK_SCHEMA}"
        + ", ids array<int>" * with_ids
    )
    return docs.select("doc_id", sanitised_text()).mapInArrow(
        tokenise_partition, schema_ddl
    )


class _TextEncoder:
    """Encode each text as token ids packed into bytes."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> list[bytes]:
        return [self.ids_of(text).tobytes() for text in texts.to_pylist()]

    def ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)


class _CachedWordEncoder(_TextEncoder):
    """Encode texts word by word, using a bounded cache of token ids per word.

    Cache misses are encoded in batches, with a special newline token after each word.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self.tokenizer.add_special_tokens(["\n"])
        self.separator = self.tokenizer.token_to_id("\n")
        self.known = pa.table(self.encoded(pa.array([], pa.string())))

    def __call__(self, texts: pa.Array) -> list[bytes]:
        text_indices, words = split_words(
            pc.replace_substring_regex(texts, "([a-z])([.,])", r"\1 \2")
        )
        dict_array = words.cast(pa.string()).dictionary_encode()
        # Probe the batch's distinct words with the larger cache to keep the hash table small.
        dict_indices = pc.index_in(self.known["word"], dict_array.dictionary)
        hit_indices = dict_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(dict_array.dictionary)), hit_indices)
        new_entries = self.encoded(dict_array.dictionary.take(miss_indices))
        ids = pa.concat_arrays(
            [
                *self.known["ids"].filter(dict_indices.is_valid()).chunks,
                new_entries["ids"],
            ]
        )
        self.remember(new_entries)

        ordered_ids = ids.take(np.argsort(np.r_[hit_indices, miss_indices])).take(
            dict_array.indices
        )
        return pc.binary_join(
            group_by_text(text_indices, ordered_ids, len(texts)), b""
        ).to_pylist()

    def encoded(self, words: pa.Array) -> pa.RecordBatch:
        joined_batches = (
            "\n".join(batch) + "\n"
            for batch in batched(words.to_pylist(), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [np.empty(0, _TOKEN_ID_DTYPE), *map(self.ids_of, joined_batches)]
        )
        is_separator = ids == self.separator
        end_offsets = (
            np.flatnonzero(is_separator) - np.arange(len(words))
        ) * _TOKEN_ID_DTYPE.itemsize
        buffers = map(
            pa.py_buffer, [np.r_[0, end_offsets].astype(np.int32), ids[~is_separator]]
        )
        ids_per_word = pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])
        return pa.record_batch({"word": words, "ids": ids_per_word})

    def remember(self, new_entries: pa.RecordBatch) -> None:
        cached_batches = self.known.to_batches()
        if (
            self.known.nbytes > _MAX_CACHE_BYTES
            or len(cached_batches) > _MAX_CACHED_CALLS
        ):
            # Frequent words tend to be cached early, so evict the newer half.
            cached_batches = cached_batches[: len(cached_batches) // 2]
        self.known = pa.Table.from_batches([*cached_batches, new_entries])


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: list[np.ndarray], max_length: int, with_ids: bool
) -> pa.RecordBatch:
    chunk_positions = [
        (i, start)
        for i, ids in enumerate(token_ids)
        for start in range(0, len(ids), max_length)
    ]
    chunks = [token_ids[i][start : start + max_length] for i, start in chunk_positions]
    text_indices, starts = np.array(chunk_positions, np.int64).reshape(-1, 2).T
    columns = {
        "doc_id": doc_ids.take(text_indices),
        "piece": (starts // max_length).astype(np.int32),
        "start": starts,
        "length": pa.array(map(len, chunks), pa.int64()),
        "ids_crc32": pa.array(map(zlib.crc32, chunks), pa.int64()),
    }
    if with_ids:
        columns["ids"] = pa.array(
            [ids.view(np.int32) for ids in chunks], pa.list_(pa.int32())
        )
    return pa.record_batch(columns)
