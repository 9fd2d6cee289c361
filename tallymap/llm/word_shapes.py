"""Vectorised tokenisation and word-shape features for batches of texts.

A token is a run of letters and digits, a newline, or any other single non-whitespace character.
Its shape encodes its character classes, its length and whether it directly follows the previous
token. Each ASCII punctuation character has its own shape.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymap.llm.crf import CONTEXT_WINDOW, SequenceBatch
from tallymap.llm.texts import to_code_points, map_characters

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_CAPITALISED = 8
_SIGN = 16
_ASCII_SIZE = 128
_MAX_NUMBER_LENGTH = 20
_LENGTH_CLASSES = np.array([2, 3])

_FIRST_NUMBER_SHAPE = _ASCII_SIZE + 1
_FIRST_WORD_SHAPE = _FIRST_NUMBER_SHAPE + _MAX_NUMBER_LENGTH
N_SHAPES = 2 * (_FIRST_WORD_SHAPE + _SIGN * (len(_LENGTH_CLASSES) + 1))


class TokenBatch(NamedTuple):
    """Tokens for a batch of texts. Offsets are code point positions in the concatenated texts."""

    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    words: pa.Array
    line_lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> TokenBatch:
        """Tokenise texts, padding each with newlines so its context never includes another text."""
        code_points = to_code_points(
            "".join(text + "\n" * CONTEXT_WINDOW for text in texts or [""])
        )
        char_classes = map_characters(code_points, _classify_character).astype(np.uint8)
        in_token = char_classes != 0
        in_word = in_token & (char_classes != _SIGN)
        continues_word = np.r_[False, in_word[1:] & in_word[:-1], False]
        starts = np.flatnonzero(in_token & ~continues_word[:-1])
        ends = np.flatnonzero(in_token & ~continues_word[1:]) + 1

        lengths = ends - starts
        char_codes = np.minimum(code_points, _ASCII_SIZE).astype(np.uint8)
        char_classes[starts[char_classes[starts] == _UPPER]] = _CAPITALISED
        class_masks = np.bitwise_or.reduceat(char_classes, starts).astype(np.intp)
        word_shapes = class_masks + _SIGN * np.searchsorted(
            _LENGTH_CLASSES, lengths, side="right"
        )
        shapes = np.select(
            [class_masks == _SIGN, class_masks == _DIGIT],
            [
                char_codes[starts],
                _FIRST_NUMBER_SHAPE + np.minimum(lengths, _MAX_NUMBER_LENGTH) - 1,
            ],
            _FIRST_WORD_SHAPE + word_shapes,
        )
        is_newline = char_codes[starts] == ord("\n")
        is_adjacent = np.r_[
            False, (starts[1:] == ends[:-1]) & ~is_newline[:-1] & ~is_newline[1:]
        ]

        offsets = np.r_[0, np.cumsum(lengths)]
        token_bytes = char_codes[in_token].tobytes().lower()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_bytes)]
        return cls(
            np.cumsum([0, *(len(text) + CONTEXT_WINDOW for text in texts)]),
            starts,
            ends,
            2 * shapes + is_adjacent,
            pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
            np.diff(np.flatnonzero(is_newline), prepend=-1),
        )

    def chains(self, vocabulary: Sequence[bytes]) -> SequenceBatch:
        """Build one CRF sequence per line, with each token's shape and word id as features.

        Out-of-vocabulary words share a single id.
        """
        vocab_indices = pc.index_in(self.words, pa.array(vocabulary, pa.large_binary()))
        word_features = N_SHAPES + vocab_indices.fill_null(len(vocabulary)).to_numpy()
        return SequenceBatch.of(
            np.stack([self.shapes, word_features]), self.line_lengths
        )


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdecimal():
        return _DIGIT
    return 0 if character.isspace() and character != "\n" else _SIGN
