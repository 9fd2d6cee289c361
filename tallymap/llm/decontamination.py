"""Detect benchmark contamination in a corpus using only DataFrame functions.

Each benchmark item is split into sliding windows, each represented by its word shingles and
their offsets. A document matches a window if a passage of the same length contains enough of
them. If a match may miss ``k`` shingles, at least one of any ``k + 1`` must be present. Prefix
filtering therefore joins only the rarest ``k + 1`` to the corpus, avoiding common phrases.
Candidates that do not fit within their document are dropped, and the rest are verified word by
word, so shingle hash collisions cannot affect the result.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallymap.functions.columns import prevent_inlining
from tallymap.llm.texts import (
    document_key,
    wrap_rows_with_key,
    text_hash,
    sanitised_text,
)
from tallymap.operators.screening import bloom_filter_join
from tallymap.operators.skew import lookup_join, salted_join
from tallymap.storage import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class OverlapRule(NamedTuple):
    """Settings for matching benchmark windows and flagging documents as contaminated.

    An item shorter than ``window_words`` is one window, and a window shorter than
    ``shingle_words`` is one shingle. A ``min_containment`` of 1 requires an exact match.
    The Bloom filter that prefilters the corpus has at most ``2 ** filter_bits`` rows; size it at
    about one row per ten benchmark words.
    """

    window_words: int = 13
    shingle_words: int = 5
    min_containment: float = 1.0
    contaminated_percent: int = 5
    filter_bits: int = 20


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
    ``n_hit`` counts the words covered by any matched window, and ``item_ids`` lists the sorted,
    distinct, non-null ids of the matched items. Null text has no words, and text without words
    never matches. Rows with a null or duplicate id are evaluated on their own text, and other
    columns are ignored. An empty benchmark flags nothing; an empty corpus returns no rows.
    """
    return _compute_overlap(docs, benchmark, rule).drop("document")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`compute_benchmark_overlap`, preserving all columns."""
    overlap = _compute_overlap(docs, benchmark, rule)
    contaminated = materialize(
        overlap.filter("contaminated").select("document").distinct(), "leaks"
    )
    return bloom_filter_join(
        wrap_rows_with_key(docs), contaminated, ["document"], "left_anti"
    ).select("row.*")


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    if not 0 < rule.min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    windows = materialize(_build_windows(benchmark, rule), "windows")
    shingles = materialize(_build_window_shingles(windows, rule), "window-shingles")
    widths = [row.width for row in shingles.select("width").distinct().collect()]
    keyed_docs = docs.select(document_key(text_hash()), "text")
    scanned = materialize(
        _scan(keyed_docs, shingles, widths or [rule.shingle_words], rule), "sightings"
    )

    candidates = materialize(
        _candidates(scanned.filter("sighted"), shingles, rule), "candidates"
    )
    hits = materialize(_verify_candidates(keyed_docs, candidates, rule), "hits")
    matches = hits.select("document", "n_hit", explode("windows").alias("window"))
    per_document = (
        lookup_join(
            matches,
            windows,
            ["window"],
            spread_by=["document"],
            row_bytes=_estimate_window_bytes(),
        )
        .groupBy("document", "n_hit")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    doc_lengths = scanned.filter("opens_text").select("document", "n_words")
    n_hit = zeroifnull("n_hit").cast("long")
    meets_threshold = 100 * n_hit >= rule.contaminated_percent * col("n_words")
    return salted_join(doc_lengths, per_document, ["document"], "left").select(
        "document.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
        "document",
    )


def _build_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with each window joined into a string."""
    starts = _one_based_range(greatest(size("words") - rule.window_words + 1, lit(1)))
    windows = transform(
        starts, lambda pos: array_join(F.slice("words", pos, rule.window_words), " ")
    )
    items = benchmark.select("item_id", _tokenise()).filter("size(words) > 0")
    return items.select("item_id", explode(windows).alias("window")).distinct()


def _build_window_shingles(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    distinct_windows = (
        windows.select("window").distinct().withColumn("words", split("window", " "))
    )
    with_sizes = distinct_windows.withColumn("length", size("words"))
    with_sizes = with_sizes.withColumn(
        "width", least("length", lit(rule.shingle_words))
    )
    hashes = posexplode(_shingle_hashes()).alias("offset", "shingle")
    return with_sizes.select("window", "length", "width", hashes)


def _scan(
    keyed_docs: DataFrame, shingles: DataFrame, widths: Sequence[int], rule: OverlapRule
) -> DataFrame:
    """Scan the corpus once, keeping each text's first row and every Bloom filter hit."""
    slot = shiftrightunsigned("shingle", 64 - rule.filter_bits).alias("slot")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int((shingle >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = shingles.groupBy(slot).agg(bit_or(bits).alias("set_bits"))
    hashes = posexplode_outer(_shingle_hashes()).alias("place", "shingle")
    return (
        keyed_docs.select("document", _tokenise())
        .withColumn("n_words", size("words").cast("long"))
        .withColumn("width", explode(lit(list(widths))))
        .select("document", "n_words", "width", hashes)
        .select("*", slot)
        .join(broadcast(bloom_filter), "slot", "left")
        .withColumn("sighted", col("set_bits").bitwiseAND(bits) == bits)
        .withColumn(
            "opens_text", (zeroifnull("place") == 0) & (col("width") == widths[0])
        )
        .filter("sighted OR opens_text")
        .select("document", "n_words", "place", "shingle", "sighted", "opens_text")
    )


def _candidates(
    bloom_hits: DataFrame, shingles: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Collect the candidate matches per ``document`` that pass the prefix and bounds filters."""
    frequencies = bloom_hits.groupBy("shingle").count()
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    prefixes = materialize(
        salted_join(shingles, frequencies, ["shingle"], "left", spread_by=["window"])
        .withColumn("rank", row_number().over(rarest_first))
        .filter(col("rank") <= _max_missing_shingles(col("length"), rule) + 1)
        .filter("count > 0")
        .select("shingle", "offset", "length", "window"),
        "prefixes",
    )
    row_bytes = _estimate_window_bytes()
    return (
        lookup_join(
            bloom_hits,
            prefixes,
            ["shingle"],
            spread_by=["document"],
            row_bytes=row_bytes,
        )
        .withColumn("start", expr("place - offset + 1"))
        .filter("length <= n_words AND start BETWEEN 1 AND n_words - length + 1")
        .groupBy("document")
        .agg(collect_set(struct("start", "length", "window")).alias("candidates"))
    )


def _verify_candidates(
    keyed_docs: DataFrame, candidates: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the verified ``windows`` and covered word count for each matching ``document``."""

    def is_contained(candidate: Column) -> Column:
        passage = F.slice("words", candidate.start, candidate.length)
        word_matches = zip_with(
            passage, split(candidate.window, " "), lambda a, b: a == b
        )
        width = least(candidate.length, lit(rule.shingle_words))
        missing_shingles = F.filter(
            _one_based_range(candidate.length - width + 1),
            lambda pos: array_contains(F.slice(word_matches, pos, width), False),
        )
        is_exact = array_join(passage, " ") == candidate.window
        return is_exact | (
            size(missing_shingles) <= _max_missing_shingles(candidate.length, rule)
        )

    positions = transform(
        "held", lambda hit: sequence(hit.start, hit.start + hit.length - 1)
    )
    row_bytes = 64 * (size("candidates") + 1) + octet_length(
        array_join("candidates.window", "")
    )
    return (
        bloom_filter_join(keyed_docs, candidates, ["document"], row_bytes=row_bytes)
        .select("document", "candidates", _tokenise())
        .select(
            "document",
            prevent_inlining(F.filter("candidates", is_contained)).alias("held"),
        )
        .filter("size(held) > 0")
        .select(
            "document",
            size(array_distinct(flatten(positions))).alias("n_hit"),
            array_distinct("held.window").alias("windows"),
        )
    )


def _tokenise() -> Column:
    lowered = translate(
        sanitised_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return prevent_inlining(regexp_extract_all(lowered, lit(WORD_PATTERN), 0)).alias(
        "words"
    )


def _shingle_hashes() -> Column:
    """Hash each ``width``-word shingle in ``words``, or return null if there are too few words."""
    starts = _one_based_range(size("words") - col("width") + 1)
    return transform(starts, lambda pos: xxhash64(F.slice("words", pos, col("width"))))


def _max_missing_shingles(length: Column, rule: OverlapRule) -> Column:
    """Return how many shingles a window of this length can miss and still match."""
    n_shingles = greatest(length - rule.shingle_words + 1, lit(1))
    return n_shingles - ceil(F.round(n_shingles * rule.min_containment, 9))


def _one_based_range(last: Column) -> Column:
    return when(last > 0, sequence(lit(1), last))


def _estimate_window_bytes() -> Column:
    return octet_length("window") + 64
