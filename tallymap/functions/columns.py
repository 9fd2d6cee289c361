"""Small general-purpose column helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    explode,
    expr,
    lit,
    pmod,
    unix_micros,
)

MICROSECONDS_PER_DAY = 86_400_000_000


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal in a single JVM call, regardless of its length."""
    return expr(
        f"CAST(array({', '.join(f'{value:d}L' for value in values)}) AS array<bigint>)"
    )


def is_finite(*col_names: str) -> Column:
    """Return true where none of the named columns is null, NaN or infinite."""
    return expr(
        " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in col_names)
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    micros = unix_micros(timestamp_col)
    midnight_micros = micros - pmod(micros, lit(MICROSECONDS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROSECONDS_PER_DAY).cast("int"))


def prevent_inlining(expression: Column) -> Column:
    """Wrap ``expression`` as a top-level column that later filters cannot inline and recompute."""
    return explode(array(expression))
