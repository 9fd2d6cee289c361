"""Run ad hoc SQL over geometry views.

Spark parses and runs the statement, with the ``ST_`` functions registered as SQL functions. Using
them as a join condition would produce a Cartesian product, so such plans are rejected. There are
two ways to join on geometry instead:

* Pass a :func:`~tallymap.operators.spatial.joins.spatial_join` of any type as a named view.
* Join two named views in one of these forms, with geometry columns as the arguments::

      FROM a, b WHERE ST_Contains(a.shape, b.spot)
      FROM a [LEFT] JOIN b ON ST_Distance(a.spot, b.spot) < 2 [AND ...]

  A grid join then filters the second view to the rows that match the first.
"""

from __future__ import annotations

import math
import re
import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from tallymap.functions import planar
from tallymap.functions.geometry import SQL_FUNCTIONS, register_sql_functions
from tallymap.functions.text import NUMBER_PATTERN
from tallymap.operators.spatial.joins import join_distinct_geometries, shape_key

_QUOTED_OR_COMMENT_PATTERN = re.compile(
    r"""\b[rR]'[^']*' | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*.*?\*/""",
    re.DOTALL | re.VERBOSE,
)
_SIMPLE_JOIN_PATTERN = re.compile(
    rf"""\bFROM \s+ (?P<a>\w+)
    (?: \s+ (?:AS\s+)? (?!(?:RIGHT|FULL|SEMI|ANTI|NATURAL)\b) (?P<as_a>\w+) )??
    (?: \s*, | \s+ (?:(?:INNER|CROSS|LEFT|LEFT\s+OUTER)\s+)? JOIN\b ) \s*
    (?P<second> (?P<b>\w+) (?: \s+ (?:AS\s+)? (?P<as_b>\w+) )?? ) \s+ (?:ON|(?P<where>WHERE)) \s+
    (?P<term> ST_(?:Contains|(?P<distance>Distance)) \s*
        \( \s* (?P<first_argument>[\w.]+) \s*,\s* (?P<second_argument>[\w.]+) \s* \)
        (?(distance) \s* < (?P<inclusive>=)? \s* (?P<radius>{NUMBER_PATTERN}) ) )
    \s* (?= \Z | [;)] | AND\b(?!.*\bOR\b)
        | (?:WHERE|GROUP|HAVING|ORDER|LIMIT|UNION|EXCEPT|INTERSECT|JOIN|INNER|LEFT)\b )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ENVELOPE_CALL_PATTERN = re.compile(r"(?i)\bST_Envelope_Aggr\s*\(")
_DDL_PREFIX_PATTERN = re.compile(
    r"(?is)\s*(CREATE|CACHE|ALTER)\b.*?\bAS\b(?=[\s(]*(SELECT|WITH|FROM)\b)"
)
# Inlined ST_Contains and ST_Distance calls are recognized in a query plan by SIGNUM and SQRT.
_CARTESIAN_JOIN_PATTERN = re.compile(
    r"(?:BroadcastNestedLoopJoin|CartesianProduct) .*\b(?:SIGNUM|SQRT)\("
)


def spatial_sql(spark: SparkSession, statement: str, **views: DataFrame) -> DataFrame:
    """Register ``views`` as temporary views, replacing existing ones, and run ``statement``.

    Raises ``ValueError`` before execution if the plan has a Cartesian join on a spatial predicate.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    if used_functions := [
        name for name in SQL_FUNCTIONS if name.lower() in statement.lower()
    ]:
        register_sql_functions(spark, *used_functions)

    statement, helper_views = _expand_envelope_aggregates(statement), []
    # Rewrite in reverse order so that the offsets of earlier matches stay valid.
    for join in reversed(
        list(_SIMPLE_JOIN_PATTERN.finditer(_mask_quotes_and_comments(statement)))
    ):
        statement = _rewrite_as_grid_join(spark, statement, join, helper_views)
    ddl_prefix = _DDL_PREFIX_PATTERN.match(_mask_quotes_and_comments(statement))
    try:
        query = statement[ddl_prefix.end() :] if ddl_prefix else statement
        if _CARTESIAN_JOIN_PATTERN.search(spark.sql(f"EXPLAIN {query}").first()[0]):
            raise ValueError(
                "This statement would compare all pairs of rows on a spatial condition. Join two "
                "named views on their geometry columns, or offer a spatial_join() as a view."
            )
        return spark.sql(statement)
    finally:
        # A view stores its query as text, so it needs the helper views for as long as it exists.
        for helper_view in () if ddl_prefix else helper_views:
            spark.catalog.dropTempView(helper_view)


def _mask_quotes_and_comments(statement: str) -> str:
    """Blank out comments and mask quoted text, preserving character offsets."""

    def mask(match: re.Match) -> str:
        return (" " if match[0].startswith(("--", "/*")) else "?") * len(match[0])

    return _QUOTED_OR_COMMENT_PATTERN.sub(mask, statement)


def _expand_envelope_aggregates(statement: str) -> str:
    """Expand ``ST_Envelope_Aggr`` calls inline, since a SQL function cannot be an aggregate."""
    for call in reversed(
        list(_ENVELOPE_CALL_PATTERN.finditer(_mask_quotes_and_comments(statement)))
    ):
        rest = _mask_quotes_and_comments(statement)[call.end() :]
        end = call.end() + list(
            accumulate((c == "(") - (c == ")") for c in rest)
        ).index(-1)
        aggregate = planar.envelope_aggregate(statement[call.end() : end])
        statement = statement[: call.start()] + aggregate + statement[end + 1 :]
    return statement


def _rewrite_as_grid_join(
    spark: SparkSession, statement: str, join: re.Match, helper_views: list[str]
) -> str:
    """Replace the second view with its grid join matches, if each view supplies one argument."""
    is_shadowed = re.search(
        rf"(?i)(?:\b{join['a']}|\b{join['b']}|\?)\s*(?:AS\s*)?\(", join.string
    )
    if is_shadowed or join["where"] and re.search(r"(?i)\bLEFT\b", join[0]):
        return statement
    tables = {
        (join[f"as_{side}"] or join[side]).lower(): spark.table(join[side])
        for side in "ab"
    }
    argument_matches = [
        [
            (alias, name)
            for alias, table in tables.items()
            for name in table.columns
            if argument.lower() in (name.lower(), f"{alias}.{name.lower()}")
        ]
        for argument in join.group("first_argument", "second_argument")
    ]
    columns = dict(matches[0] for matches in argument_matches if len(matches) == 1)
    if len(columns) < 2:
        return statement

    (left_alias, right_alias), relation = tables, (
        "contains" if list(columns) == list(tables) else "within"
    )
    if join["distance"]:
        relation = math.nextafter(
            float(join["radius"]), math.inf, steps=bool(join["inclusive"])
        )
    helper_views.append(helper_view := f"_spatial_{uuid.uuid4().hex}")
    on = columns[left_alias], columns[right_alias]
    join_distinct_geometries(*tables.values(), on, relation).toDF(
        "_key", "_row"
    ).createTempView(helper_view)
    join_key = shape_key(f"{left_alias}.{columns[left_alias]}")
    subquery = f"LATERAL (SELECT _row.* FROM {helper_view} WHERE _key = {join_key}) {right_alias}"
    (start, stop), (predicate_start, predicate_stop) = join.span("second"), join.span(
        "term"
    )
    return f"{statement[:start]} {subquery}{statement[stop:predicate_start]}TRUE {statement[predicate_stop:]}"
