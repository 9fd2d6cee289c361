"""Detect secrets and link them into multi-part credentials.

High-confidence matches are always reported: password assignments, access key IDs and long
hexadecimal strings. Low-confidence candidates, such as usernames, hosts and high-entropy tokens,
are reported only if a complementary part is nearby and in the same scope: a secret requires an
identifier or an endpoint, and either of those requires a secret.

A scope is a paragraph or a section of a configuration file. Scopes never span documents, so the
interval join between parts runs within the scan and needs no shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallymap.llm.spans import SPANS_SCHEMA, Span, select_non_overlapping, mask_spans
from tallymap.llm.texts import per_text, with_struct_fields

MAX_LINK_DISTANCE = 200
MASK = "[REDACTED]"
IDENTIFIER, SECRET, ENDPOINT = ROLES = ("identifier", "secret", "endpoint")

_MIN_ENTROPY_BITS = 3.5
_CREDENTIALS_SCHEMA = "array<struct<secret: int, identifier: int, endpoint: int>>"
_SCOPE_BOUNDARY_PATTERN = re.compile(
    r"\n[ \t\r]*(?=\n|---|\[[^\]\n]{1,80}\][ \t\r]*\n)"
)
_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_VALUE_PATTERN = r"""(?P<part>[^\s"',;\[\]{}<>]{3,})"""


def _has_high_entropy(word: str) -> bool:
    char_probs = [count / len(word) for count in Counter(word).values()]
    has_all_char_classes = all(
        any(map(predicate, word))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return (
        has_all_char_classes
        and -sum(p * math.log2(p) for p in char_probs) >= _MIN_ENTROPY_BITS
    )


class DetectionRule(NamedTuple):
    """Regex rule for a credential part. The span is the ``part`` group, or else the whole match."""

    role: str
    pattern: str
    certain: bool = False
    accepts: Callable[[str], bool] = bool


# When low-confidence candidates overlap, the earlier rule takes precedence.
RULES = {
    "assign": DetectionRule(
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6,}}",
        True,
    ),
    "access": DetectionRule(IDENTIFIER, r"AKIA[A-Z0-9]{16,}", True),
    "hex": DetectionRule(SECRET, r"[0-9a-f]{24,}", True),
    "url_user": DetectionRule(IDENTIFIER, r"://(?P<part>[^\s:/@]+):[^\s/@]+@"),
    "url_password": DetectionRule(SECRET, r"://[^\s:/@]*:(?P<part>[^\s/@]+)@"),
    "url_host": DetectionRule(
        ENDPOINT, r"""://(?:[^\s/@]*@)?(?P<part>\w[^\s"',;<>@?]*)"""
    ),
    "host": DetectionRule(
        ENDPOINT,
        rf"(?i)(?:\b|_)(?:host|hostname|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    "account": DetectionRule(
        IDENTIFIER,
        r"(?i)(?:\b|_)(?:login|uid|(?:user|account)(?:_?name|_?s?id)?"
        rf"|(?:client|app|key|tenant)[_-]?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    "passphrase": DetectionRule(
        SECRET,
        r"(?i)(?:\b|_)(?:pwd|pin|auth|secret|token|pass(?:word|wd|phrase)?"
        rf"|(?:api|access|account|private|secret)[_-]?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    "opaque": DetectionRule(
        SECRET, r"[A-Za-z0-9+/_-]{20,}=*", accepts=_has_high_entropy
    ),
}
CERTAIN_KINDS = tuple(kind for kind, rule in RULES.items() if rule.certain)


class Findings(NamedTuple):
    """Spans detected in a text, and each credential's (secret, identifier, endpoint) start offsets."""

    spans: list[Span]
    credentials: list[tuple[int, int | None, int | None]]


def scan_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add ``spans``, sorted by start offset and then ``RULES`` order, and linked ``credentials``.

    Two parts are linked if they are at most ``reach`` characters apart. A credential is a secret
    with its nearest identifier and endpoint, one of which may be null; ties go to the earlier span.
    Each row is scanned independently and in full, and null or empty text produces empty arrays.
    Empty input returns no rows, and existing columns with these names are replaced.
    """

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        findings = list(scan_texts(texts, reach))
        return {
            "spans": [f.spans for f in findings],
            "credentials": [f.credentials for f in findings],
        }

    return with_struct_fields(
        docs,
        per_text(
            scan_batch, f"spans {SPANS_SCHEMA}, credentials {_CREDENTIALS_SCHEMA}"
        ),
    )


def redact_text(reach: int = MAX_LINK_DISTANCE, mask: str = MASK) -> Column:
    """Return ``text`` with :func:`scan_secrets` spans replaced by ``mask``, or null if it has none."""
    return mask_spans(
        lambda texts: (findings.spans for findings in scan_texts(texts, reach)), mask
    )


def scan_texts(texts: pa.Array, reach: int = MAX_LINK_DISTANCE) -> Iterator[Findings]:
    """Yield the findings for each text, prefiltering rules with Arrow's linear-time regex engine."""
    rule_hits = np.column_stack(
        [pc.match_substring_regex(texts, r.pattern) for r in RULES.values()]
    )
    for text, hits in zip(texts.to_pylist(), rule_hits):
        candidates = [
            span
            for kind, hit in zip(RULES, hits)
            if hit
            for span in _find_rule_matches(kind, text)
        ]
        yield (
            _link_credentials(text, candidates, reach)
            if candidates
            else Findings([], [])
        )


def _find_rule_matches(kind: str, text: str) -> Iterator[Span]:
    rule = RULES[kind]
    pattern = re.compile(rule.pattern, re.ASCII)
    group = pattern.groupindex.get("part", 0)
    valid_matches = (
        match for match in pattern.finditer(text) if rule.accepts(match[group])
    )
    return (Span(kind, *match.span(group), rule.certain) for match in valid_matches)


def _link_credentials(text: str, candidates: Sequence[Span], reach: int) -> Findings:
    high_confidence = [span for span in candidates if span.certain]
    low_confidence = select_non_overlapping(
        high_confidence, (span for span in candidates if not span.certain), len(text)
    )
    candidates = sorted(high_confidence + low_confidence, key=lambda span: span.start)
    scope_ends = [match.end() for match in _SCOPE_BOUNDARY_PATTERN.finditer(text)]
    by_role = {
        role: _Intervals(
            [span for span in candidates if RULES[span.kind].role == role], scope_ends
        )
        for role in ROLES
    }
    findings = Findings([], [])
    for span in candidates:
        is_secret = RULES[span.kind].role == SECRET
        target_roles = (IDENTIFIER, ENDPOINT) if is_secret else (SECRET,)
        linked_spans = [by_role[role].nearest(span, reach) for role in target_roles]
        if span.certain or any(linked_spans):
            findings.spans.append(span)
        if is_secret and any(linked_spans):
            findings.credentials.append(
                (span.start, *(linked and linked.start for linked in linked_spans))
            )
    return findings


class _Intervals:
    """One side of the interval join: sorted spans, excluding those contained in another."""

    def __init__(self, spans: Sequence[Span], scope_ends: Sequence[int]):
        self.scope_ends, self.spans = scope_ends, []
        for span in spans:
            if not self.spans or span.end > self.spans[-1].end:
                self.spans.append(span)

    def nearest(self, query: Span, reach: int) -> Span | None:
        def distance(other: Span) -> int:
            return max(other.start - query.end, query.start - other.end, 0)

        def scope_id(span: Span) -> int:
            return bisect_right(self.scope_ends, span.start)

        index = bisect_left(self.spans, query.start, key=lambda span: span.start)
        neighbours = self.spans[max(index - 1, 0) : index + 1]
        matches = (
            other
            for other in neighbours
            if distance(other) <= reach and scope_id(other) == scope_id(query)
        )
        return min(matches, key=distance, default=None)
