"""Finding personal data with exact patterns and a conditional random field.

Patterns with checks find what is certain: e-mail addresses, IPv4 addresses, card numbers and
international phone numbers. The field tags every token from the shapes and words around it, and
so adds what only context shows: names, street addresses, birth dates, local phone numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, expr, xxhash64

from tallymap.llm import crf
from tallymap.llm.spans import SPANS_SCHEMA, Span, select_non_overlapping, mask_spans
from tallymap.llm.texts import CHUNK_BYTES, per_text, sanitised_text, with_struct_fields
from tallymap.llm.word_shapes import N_SHAPES, TokenBatch

MAX_EXAMPLES = 20_000
MASK = "[PERSONAL]"

_MIN_WORD_COUNT = 20
_EXAMPLES_PER_BATCH = 64
_SECTION_PATTERN = regex.compile(
    r"(?s).{1,100000}\Z|.{1,100000}\n|.{1,100000}\s|.{1,100000}"
)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdecimal()]


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in text.split(".")]
    return len(parts) == 4 and all(
        len(p) < 4 and p.isdecimal() and int(p) <= 255 for p in parts
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_checksum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


class PiiPattern(NamedTuple):
    """A PII regex, a cheap prefilter that every matching text must pass, and a validator."""

    expression: str
    clue: str
    accepts: Callable[[str], bool] = bool


# (*SKIP) advances past a run that failed to match, keeping the search linear on long runs.
PII_PATTERNS = {
    "email": PiiPattern(
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "@"
    ),
    "ip": PiiPattern(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}", r"[0-9]\.[0-9]+\.[0-9]", _is_ip),
    "card": PiiPattern(r"[0-9](?:[ -]?[0-9])+", r"(?:[0-9][ -]?){13}", _is_card),
    "phone": PiiPattern(r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone),
}


class Tagger(NamedTuple):
    """A trained CRF with its entity types and vocabulary."""

    field: crf.Crf
    kinds: Sequence[str]
    vocabulary: Sequence[bytes]

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans in each text's most likely tag sequence. Ties go to the lower tag.

        Long texts are tagged in sections, split at line breaks where possible.
        """
        spans: list[list[Span]] = [[] for _ in texts]
        sections = [
            (i, match)
            for i, text in enumerate(texts)
            for match in _SECTION_PATTERN.finditer(text)
        ]
        ends = accumulate(len(match[0]) for _, match in sections)
        for _, chunk in groupby(
            zip(sections, ends), lambda pair: pair[1] // (2 * CHUNK_BYTES)
        ):
            text_indices, matches = zip(*(section for section, _ in chunk))
            for i, tag, start, end in self._decode(
                [match[0] for match in matches]
            ).tolist():
                kind = self.kinds[tag // 2]
                offset = matches[i].start()
                spans[text_indices[i]].append(
                    Span(kind, offset + start, offset + end, False)
                )
        return spans

    def _decode(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row per span: text index, first tag, start offset and end offset."""
        tokens = TokenBatch.of(texts)
        tags = self.field.decode(tokens.chains(self.vocabulary))
        tags[np.cumsum(tokens.line_lengths) - 1] = 0
        first_tokens = np.flatnonzero(tags % 2)
        boundaries = np.flatnonzero((tags == 0) | (tags % 2 == 1))
        last_tokens = (
            boundaries[np.searchsorted(boundaries, first_tokens, side="right")] - 1
        )
        text_indices = (
            np.searchsorted(
                tokens.text_starts, tokens.starts[first_tokens], side="right"
            )
            - 1
        )
        starts, ends = [
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
        ] - tokens.text_starts[text_indices]
        return np.c_[text_indices, tags[first_tokens], starts, ends]


def train_tagger(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on short texts labelled with ``spans`` (``kind``, ``start``, ``end``).

    At most ``max_examples`` rows are sampled by hash. A null span list is treated as empty.
    Spans that are incomplete or overlap an earlier one are ignored. A tagger trained on no
    examples returns no spans.
    """
    valid_spans = expr(
        "filter(spans, span -> isnotnull(span.kind) AND span.start < span.end)"
    )
    examples = labelled.select(
        sanitised_text(), coalesce(valid_spans, array()).alias("spans")
    )
    rows = (
        examples.orderBy(xxhash64("text", "spans"))
        .limit(max_examples)
        .toArrow()
        .to_pylist()
    )
    kinds = sorted({span["kind"] for row in rows for span in row["spans"]})
    encoded = [
        _encode_labels(batch, kinds) for batch in batched(rows, _EXAMPLES_PER_BATCH)
    ]
    counts = Counter(word for tokens, _ in encoded for word in tokens.words.to_pylist())
    frequent_words = (word for word, n in counts.items() if n >= _MIN_WORD_COUNT)
    vocabulary = sorted(
        word for word in frequent_words if word.isalpha() and len(word) > 1
    )
    batches = [(tokens.chains(vocabulary), tags) for tokens, tags in encoded]
    return Tagger(
        crf.train(batches, N_SHAPES + len(vocabulary) + 1, len(kinds)),
        kinds,
        vocabulary,
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add the detected PII as ``spans``, sorted by kind (``PII_PATTERNS`` first), then by start.

    Regexes match left to right without overlap within a kind. A CRF span is added unless it
    overlaps a regex match or fails its kind's validator. Rows are scanned independently, without
    a shuffle, and null or empty text has no spans. Empty input returns no rows, and an existing
    ``spans`` column is replaced.
    """
    detections = per_text(
        lambda texts: {"spans": list(find_spans(texts, tagger))},
        f"spans {SPANS_SCHEMA}",
    )
    return with_struct_fields(docs, detections)


def redact_text(tagger: Tagger, mask: str = MASK) -> Column:
    """Return ``text`` with each :func:`find_personal_data` span masked, or null if it has none."""
    return mask_spans(lambda texts: find_spans(texts, tagger), mask)


def find_spans(column: pa.Array, tagger: Tagger) -> Iterator[list[Span]]:
    """The personal data in each text."""
    texts = column.to_pylist()
    kinds = [*PII_PATTERNS, *tagger.kinds]
    prefilter_hits = np.column_stack(
        [pc.match_substring_regex(column, p.clue) for p in PII_PATTERNS.values()]
    )
    for text, text_hits, crf_spans in zip(texts, prefilter_hits, tagger.tag(texts)):
        candidates = (
            Span(kind, *match.span(), True)
            for (kind, pattern), may_match in zip(PII_PATTERNS.items(), text_hits)
            if may_match
            for match in regex.finditer(pattern.expression, text)
        )
        regex_spans = _filter_valid_spans(text, candidates)
        spans = regex_spans + select_non_overlapping(
            regex_spans, _filter_valid_spans(text, crf_spans), len(text)
        )
        yield sorted(spans, key=lambda span: (kinds.index(span.kind), span.start))


def _filter_valid_spans(text: str, spans: Iterable[Span]) -> list[Span]:
    return [
        span
        for span in spans
        if span.kind not in PII_PATTERNS
        or PII_PATTERNS[span.kind].accepts(text[span.start : span.end])
    ]


def _encode_labels(
    rows: Sequence[dict], kinds: Sequence[str]
) -> tuple[TokenBatch, np.ndarray]:
    tokens = TokenBatch.of([row["text"] for row in rows])
    tags = np.zeros(len(tokens.starts), np.intp)
    for row, text_start in zip(rows, tokens.text_starts):
        for span in row["spans"]:
            bounds = text_start + np.clip(
                [span["start"], span["end"]], 0, len(row["text"])
            )
            span_tags = tags[slice(*np.searchsorted(tokens.starts, bounds))]
            if not span_tags.any():
                span_tags[:] = 2 * kinds.index(span["kind"]) + 2
                span_tags[:1] -= 1
    return tokens, tags
