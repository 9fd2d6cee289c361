"""Strict parsing of CSV fields and numeric strings.

Spark's built-in casts trim whitespace and accept ``NaN``, ``Infinity`` and ``1.5f``, which would
let dirty values pass as numbers. These expressions return null for such values and never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    trim,
    when,
)

# Reject integers with too many digits in the regex, because failed casts are slow.
INT_PATTERN = r"[+-]?+0*[0-9]{1,10}"
BIGINT_PATTERN = r"[+-]?+0*[0-9]{1,19}"
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The pattern a string must match to be parsed as each type, narrowest type first.
TYPE_PATTERNS = {
    "int": INT_PATTERN,
    "bigint": BIGINT_PATTERN,
    "double": NUMBER_PATTERN,
    "date": ISO_DATE_PATTERN,
}

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, unquoting but not trimming them.

    Unlike ``from_csv``, this needs no schema, so it also gives the actual field count. Quoted
    fields may contain commas and doubled quotes; an unclosed quote extends to the end of the line.
    """
    fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN))
    return transform(fields, _unquote)


def parse(text: Column, type_name: str) -> Column:
    """Parse ``text`` as the named type; null if it is empty, malformed or out of range."""
    if type_name == "string":
        return nullif(text, lit(""))
    return when(
        text.rlike(rf"\A{TYPE_PATTERNS[type_name]}\z"), text.try_cast(type_name)
    )


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Trim spaces and parse a decimal, rounding half away from zero; null on overflow."""
    trimmed = trim(text)
    magnitude = F.abs(parse(trimmed, "double"))
    # Check the magnitude first, because the decimal cast would fully expand extreme exponents.
    castable = when(
        magnitude.between(10.0 ** -(scale + 1), 10.0 ** (precision - scale)), trimmed
    )
    return castable.when(magnitude < 1, "0").try_cast(f"decimal({precision},{scale})")


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)
