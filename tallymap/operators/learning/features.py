"""One-hot encoding and scaling of a classifier's inputs.

A numeric column is one feature. A string column gets a 0/1 indicator per category, ordered by
descending frequency, then by code point; the last is dropped by default. Strings match exactly.

Rows are encoded by joining a category lookup table and stored as sparse vectors, so the cost per
row is independent of cardinality. MLlib's indexer is not used, because it cannot both drop the
last category and encode unseen categories as all zeros.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tallymap.functions.columns import prevent_inlining, quoted
from tallymap.operators.ordering import running_totals
from tallymap.operators.profiling import value_counts
from tallymap.operators.skew import MAX_BROADCAST_BYTES, lookup_join, salted_join
from tallymap.session import create_small_dataframe
from tallymap.storage import materialize


class Feature(NamedTuple):
    """A numeric column, or the indicator for one category of a string column."""

    column: str
    category: str | None = None

    @property
    def name(self) -> str:
        """The feature name, e.g. ``age`` for a numeric column, ``sex=female`` for an indicator."""
        return (
            self.column if self.category is None else f"{self.column}={self.category}"
        )


Encoding = tuple[Feature, ...]


def build_category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each category of the string columns with ``n_rows`` and a 0-based ``category_no``."""
    counts = value_counts(df, columns).withColumn("categories", lit(1))
    sort_key = expr("struct(-n_rows, category)")
    return running_totals(counts, ["column_name"], sort_key, ["categories"]).selectExpr(
        "column_name", "category", "int(categories_so_far - 1) AS category_no", "n_rows"
    )


def fit_encoding(
    df: DataFrame, input_cols: Sequence[str], drop_last: bool = True
) -> Encoding:
    """Return the features of ``input_cols`` in order, one-hot encoding the categories in ``df``."""
    return fit_encodings(df, input_cols, [lit(True)], drop_last)[0]


def fit_encodings(
    df: DataFrame,
    input_cols: Sequence[str],
    predicates: Sequence[Column],
    drop_last: bool = True,
) -> list[Encoding]:
    """Fit one encoding per predicate in a single scan, each using only its matching rows."""
    string_cols = [
        name for name in input_cols if isinstance(df.schema[name].dataType, StringType)
    ]
    subset_counts = array(*map(count_if, predicates)).alias("sizes")
    counts = (
        value_counts(df, string_cols, subset_counts).dropna().collect()
        if string_cols
        else []
    )

    def build_features(name: str, subset: int) -> list[Feature]:
        if name not in string_cols:
            return [Feature(name)]
        seen = [
            (-n[subset], value)
            for column, value, n in counts
            if column == name and n[subset]
        ]
        return [
            Feature(name, value)
            for _, value in sorted(seen)[: -1 if drop_last else None]
        ]

    return [
        tuple(
            feature for name in input_cols for feature in build_features(name, subset)
        )
        for subset in range(len(predicates))
    ]


def with_sparse_vector(
    df: DataFrame,
    encoding: Encoding,
    labels: Sequence | None = None,
    label_type: str = "int",
) -> DataFrame:
    """Add a sparse vector column, ``entries``, with a ``label`` and ``value`` per input column.

    A feature's label is its index in the encoding, unless overridden by ``labels``. The label is
    null for a category without an indicator, and the value is null for a null input.
    """
    labels_by_column: dict[str, dict[str | None, Any]] = {}
    for (column, category), label in zip(encoding, labels or range(len(encoding))):
        labels_by_column.setdefault(column, {})[category] = label

    entries = []
    columns = [quoted(name) for name in df.columns]
    for i, (column, lookup) in enumerate(labels_by_column.items()):
        if None in lookup:
            label = lit(lookup[None]).cast(label_type)
            value = col(quoted(column)).cast("double")
        else:
            df = _join_category_lookup(df, column, lookup, f"_label_{i} {label_type}")
            label = col(f"_label_{i}")
            value = when(isnotnull(quoted(column)), 1.0)
        entries.append(struct(label.alias("label"), value.alias("value")))
    vector = array(*entries).cast(f"array<struct<label: {label_type}, value: double>>")
    return df.select(*columns, vector.alias("entries"))


def with_dense_vector(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Add a dense vector column, ``features``, as an array of doubles."""
    entry_map = expr(
        "map_from_entries(filter(entries, entry -> isnotnull(entry.label)))"
    )
    dense = f"transform(array_repeat(0D, {len(encoding)}), (zero, no) -> nvl(entries[no], zero))"
    sparse_df = with_sparse_vector(df, encoding).withColumn(
        "entries", prevent_inlining(entry_map)
    )
    return sparse_df.withColumn("features", expr(dense)).drop("entries")


def scale_features(df: DataFrame, key: str, encoding: Encoding) -> DataFrame:
    """Scale features to unit sample variance and return non-zero values per key and ``slot_no``."""
    entries = with_sparse_vector(df, encoding).selectExpr(
        key, "inline(entries) AS (slot_no, value)"
    )
    entries = entries.dropna(subset="slot_no")
    n_rows = df.count()
    # Rows with no entry for a feature are implicit zeros, which also contribute to its variance.
    sum_sq = f"count(*) * (var_pop(value) + pow(avg(value), 2) * (1 - count(*) / {n_rows or 1}))"
    stddev = expr(f"sqrt({sum_sq} / {max(n_rows - 1, 1)}) AS deviation")
    stddevs = materialize(entries.groupBy("slot_no").agg(stddev), "deviations")
    return (
        lookup_join(
            entries, stddevs.filter("deviation > 0"), ["slot_no"], spread_by=[key]
        )
        .selectExpr(key, "slot_no", "value / deviation AS scaled_value")
        .filter("scaled_value != 0")
    )


def _join_category_lookup(
    df: DataFrame, column: str, lookup: Mapping[str, Any], field_ddl: str
) -> DataFrame:
    lookup_df = create_small_dataframe(
        df.sparkSession, lookup.items(), f"{quoted(column)} string, {field_ddl}"
    )
    if sum(len(value) + 64 for value in lookup) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), column, "left")
    if df.isStreaming:
        return df.join(lookup_df, column, "left")
    return salted_join(df, lookup_df, [column], "left")
