"""Labelled text spans. Offsets are zero-based code point indices, and ends are exclusive."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from tallymap.llm.texts import per_text

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean>>"


class Span(NamedTuple):
    """A detected span. It is ``certain`` if the matched text alone confirms it, without context."""

    kind: str
    start: int
    end: int
    certain: bool


def select_non_overlapping(
    existing: Iterable[Span], candidates: Iterable[Span], length: int
) -> list[Span]:
    """Greedily select the candidates that overlap no existing or previously selected span."""
    covered, selected = bytearray(length), []
    for _, start, end, _ in existing:
        covered[start:end] = b"\1" * (end - start)
    for span in candidates:
        if covered.find(1, span.start, span.end) < 0:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(span)
    return selected


def mask_spans(
    find_spans: Callable[[pa.Array], Iterable[list[Span]]], mask: str
) -> Column:
    """Return ``text`` with each span from ``find_spans`` replaced by ``mask``, or null if none.

    Overlapping spans are merged into a single mask.
    """

    def apply_mask(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for start, end in sorted((span.start, span.end) for span in spans):
            if start >= cursor:
                parts += text[cursor:start], mask
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact(texts: pa.Array) -> dict[str, list]:
        pairs = zip(texts, find_spans(texts))
        return {
            "text": [
                apply_mask(text.as_py(), spans) if spans else None
                for text, spans in pairs
            ]
        }

    return per_text(redact, "text string").text


def span_summary_columns(kinds: Iterable[str]) -> list[Column]:
    """Flatten ``spans`` to per-kind counts and a digest of certain spans, plus all spans as text."""

    def serialise_spans(spans: Column) -> Column:
        triples = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(triples, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialise_spans(certain_spans), 256).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
    ]
