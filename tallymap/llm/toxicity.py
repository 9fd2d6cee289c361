"""Toxicity scoring with a weighted lexicon.

Each text is normalised to plain words and matched against all terms with an Aho-Corasick automaton.
Matches inside an allowlisted phrase are ignored. The remaining weights are summed and divided
by the text's length, so a single insult flags a short comment but not a long document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallymap.llm.folding import folded_phrase, folded_words
from tallymap.llm.texts import per_text, with_struct_fields

THRESHOLD = 0.7
SMOOTHING_WORDS = 50

# Common English insults and threats, weighted by the probability that a use is abusive.
TOXIC_TERM_WEIGHTS = {
    "asshole": 0.95,
    "bastard": 0.8,
    "bitch": 0.9,
    "cretin": 0.9,
    "dumbass": 0.95,
    "fuck off": 0.95,
    "fuck you": 0.95,
    "go to hell": 0.9,
    "idiot": 0.9,
    "idiots": 0.9,
    "imbecile": 0.9,
    "kill yourself": 0.95,
    "moron": 0.9,
    "morons": 0.9,
    "piece of shit": 0.95,
    "scum": 0.8,
    "scumbag": 0.95,
    "shut up": 0.5,
    "stupid": 0.6,
}
# Harmless phrases containing words that are abusive in other contexts.
ALLOWED_PHRASES = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "empty the trash",
    "idiot proof",
    "keep it simple stupid",
    "no stupid questions",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
    "winner and loser",
)

_NEGLIGIBLE_DENSITY = 0.0005
_TOXICITY_SCHEMA = "score double, n_words bigint, n_matches bigint, terms array<string>"


@dataclass(frozen=True)
class Lexicon:
    """Term weights, allowlisted phrases and logistic coefficients for scoring match density."""

    weights: Mapping[str, float] = field(default_factory=TOXIC_TERM_WEIGHTS.copy)
    exceptions: Sequence[str] = ALLOWED_PHRASES
    intercept: float = -5.0
    slope: float = 2.5

    def automaton(self) -> ahocorasick.Automaton:
        """Build a whole-phrase matcher for normalised words.

        Each match yields (term, weight). The weight is None for allowlisted phrases.
        """
        entries = {folded_phrase(term): weight for term, weight in self.weights.items()}
        entries |= dict.fromkeys(map(folded_phrase, self.exceptions))
        entries.pop("", None)
        # Normalisation maps "1" to "i", but it may also stand for "l", so match that spelling too.
        spellings = {term.replace("l", "i"): term for term in sorted(entries)}
        matcher = ahocorasick.Automaton()
        for spelling, term in (spellings | {term: term for term in entries}).items():
            matcher.add_word(f" {spelling} ", (term, entries[term]))
        matcher.make_automaton()
        return matcher


def log_match_density(total_weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return the log-scaled match weight per word, which is 0 when nothing matches."""
    return np.log1p(total_weight / (n_words + SMOOTHING_WORDS) / _NEGLIGIBLE_DENSITY)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_words``, ``n_matches`` and the distinct matched ``terms``.

    Rows are scored independently. Texts without a match, including null and empty ones, all get
    the minimum score. Empty input returns no rows. Existing columns of the same name are replaced.
    """
    return with_struct_fields(docs, _score_toxicity(docs, lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose toxicity score is strictly below ``threshold``, preserving all columns."""
    return docs.filter(_score_toxicity(docs, lexicon).score < threshold)


def matches(
    words: list[str], matcher: ahocorasick.Automaton
) -> list[tuple[str, float]]:
    """Return (term, weight) matches in normalised words, except inside allowlisted phrases."""
    raw_matches = matcher.iter(f" {' '.join(words)} ") if len(matcher) else ()
    # Sort by start offset, longest first, so that a phrase precedes the matches it contains.
    sorted_matches = sorted(
        (end - len(term), -end, term, weight) for end, (term, weight) in raw_matches
    )
    toxic_matches, allowed_span_end = [], 0
    for _, negated_end, term, weight in sorted_matches:
        if weight is None:
            allowed_span_end = max(allowed_span_end, -negated_end)
        elif -negated_end > allowed_span_end:
            toxic_matches.append((term, weight))
    return toxic_matches


def _score_toxicity(docs: DataFrame, lexicon: Lexicon) -> Column:
    matcher = docs.sparkSession.sparkContext.broadcast(lexicon.automaton())
    intercept = lexicon.intercept
    slope = lexicon.slope

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray | list]:
        n_words = np.zeros(len(texts), np.int64)
        batch_matches = []
        for i, text in enumerate(texts.to_pylist()):
            words = folded_words(text)
            n_words[i] = len(words)
            batch_matches.append(matches(words, matcher.value))
        total_weights = np.array(
            [
                math.fsum(weight for _, weight in text_matches)
                for text_matches in batch_matches
            ]
        )
        return {
            "score": 1
            / (
                1
                + np.exp(-intercept - slope * log_match_density(total_weights, n_words))
            ),
            "n_words": n_words,
            "n_matches": [len(text_matches) for text_matches in batch_matches],
            "terms": [
                sorted({term for term, _ in text_matches})
                for text_matches in batch_matches
            ],
        }

    return per_text(score_batch, _TOXICITY_SCHEMA)
