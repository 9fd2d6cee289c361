"""Read typed DataFrames from CSV files and from landing tables of raw CSV lines.

A ``lines`` argument is a DataFrame with ``file_name``, ``line_no`` (1-based) and ``line_text``.
Fields are strictly validated against the types int, bigint, double, date and string.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    regexp_count,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from tallymap.functions import text
from tallymap.functions.columns import prevent_inlining, quoted

# Coordinates are read as exact decimals with four digits before the point and twenty after.
COORDINATE_PRECISION, COORDINATE_SCALE = 24, 20

Paths = str | Sequence[str]


class InferredTable(NamedTuple):
    """Rows cast to the expected types, and the schema inferred from the source files."""

    rows: DataFrame
    inferred: StructType


def read_csv(
    spark: SparkSession,
    paths: Paths,
    *,
    header: bool = True,
    schema: StructType | str | None = None,
    delimiter: str = ",",
    drop_malformed: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read CSV files that escape quotes inside quoted fields by doubling them.

    Without a schema, types are inferred from all values if the files have a header; headerless
    files yield string columns ``_c0``, ``_c1`` and so on. ``drop_malformed`` disables column
    pruning, so the rows that are dropped do not depend on the columns selected downstream.
    """
    infer_schema = header and schema is None
    reader = spark.read.options(
        header=header, inferSchema=infer_schema, sep=delimiter, escape='"'
    )
    if drop_malformed:
        reader = reader.options(mode="DROPMALFORMED", columnPruning=False)
    return reader.options(**options).csv(
        [paths] if isinstance(paths, str) else list(paths), schema
    )


def read_with_inferred_schema(
    spark: SparkSession, paths: Paths, expected_schema: str, multiline: bool = False
) -> InferredTable:
    """Infer the schema of CSV files with headers and read the ``expected_schema`` columns present.

    Inference picks the narrowest type that fits, which can vary between batches, so values are
    then cast to the expected types. ``multiline`` allows line breaks inside quoted fields, but
    makes the files non-splittable.
    """
    # With a null marker that never occurs, only unquoted empty fields are null; "" stays a string.
    options = {"multiLine": multiline, "nullValue": "\0"}
    inferred_schema = read_csv(spark, paths, **options).schema
    selected_fields = [
        field
        for field in StructType.fromDDL(expected_schema)
        if field.name in inferred_schema.names
    ]
    # Preserve numeric-looking strings verbatim, including any leading zeros.
    string_fields = {
        field.name: field for field in selected_fields if field.dataType == StringType()
    }
    read_schema = StructType(
        [string_fields.get(field.name, field) for field in inferred_schema]
    )
    df = read_csv(spark, paths, schema=read_schema, enforceSchema=False, **options)
    typed_df = df.select(
        *(col(quoted(field.name)).cast(field.dataType) for field in selected_fields)
    )
    return InferredTable(typed_df, inferred_schema)


def has_multiline_records(spark: SparkSession, paths: Paths) -> bool:
    """Return whether any line has an unclosed quote, indicating a multiline record."""
    lines = spark.read.text([paths] if isinstance(paths, str) else list(paths))
    return not lines.filter(regexp_count("value", lit('"')) % 2 == 1).isEmpty()


def read_well_formed(
    spark: SparkSession, paths: Paths, schema: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read CSV files with headers, dropping rows with a wrong field count or an unparseable value.

    Columns are matched by name, and all files must have the same header. Columns that are not
    in the schema are dropped, and missing ``optional`` columns are filled with nulls.
    """
    raw_df = read_csv(
        spark, paths, drop_malformed=True, inferSchema=False, enforceSchema=False
    )
    header = raw_df.columns
    field_names = StructType.fromDDL(schema).names
    if header and (missing := set(field_names) - {*header, *optional}):
        raise ValueError(f"The header {header} lacks {sorted(missing)}")
    fields_sql = ", ".join(
        quoted(name) if name in header else "string(NULL)" for name in field_names
    )
    validated_df = _validate_fields(
        raw_df.selectExpr(f"array({fields_sql}) AS _fields"), schema
    )
    return validated_df.filter("reason IS NULL").select("record.*")


def validate_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Validate non-empty data lines, adding ``n_fields``, a typed ``record`` and a ``reason``.

    ``schema`` lists all fields in order. ``reason`` is null for a well-formed line; otherwise it
    is the first failed check of ``too_few_fields``, ``too_many_fields`` and ``bad_number``.
    """
    data_lines = lines.filter("line_no != 1 AND line_text != ''")
    return _validate_fields(_with_fields(data_lines), schema)


def infer_types_per_file(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count non-empty values (``n_values``) per file and column.

    Lines whose field count differs from the header's are ignored. Lines are aggregated by file,
    field count and position before joining to the headers, so a large file cannot skew the join.
    """
    join_keys = ["file_name", "n_fields", "position"]

    def explode_fields(condition: str) -> DataFrame:
        return _with_fields(lines.filter(condition)).selectExpr(
            "file_name",
            "size(_fields) AS n_fields",
            "posexplode(_fields) AS (position, value)",
        )

    def all_parse_as(type_name: str) -> Column:
        return bool_and(text.parse(col("value"), type_name).isNotNull()).alias(
            f"all_{type_name}"
        )

    headers = (
        explode_fields("line_no = 1 AND line_text != ''")
        .groupBy(*join_keys)
        .agg(F.min("value").alias("name"))
    )
    column_stats = (
        explode_fields("line_no > 1")
        .filter("value != ''")
        .groupBy(*join_keys)
        .agg(count("*").alias("n"), *map(all_parse_as, text.TYPE_PATTERNS))
    )
    type_cases = " ".join(
        f"WHEN all_{type_name} THEN '{type_name}'" for type_name in text.TYPE_PATTERNS
    )
    return headers.join(column_stats, join_keys, "left").selectExpr(
        "file_name",
        "position + 1 AS column_no",
        "name AS column_name",
        "coalesce(n, 0) AS n_values",
        f"CASE {type_cases} ELSE 'string' END AS inferred_type",
    )


def read_points(spark: SparkSession, paths: Paths, delimiter: str = ",") -> DataFrame:
    """Read ``x`` and ``y`` from the first two fields of headerless files, dropping invalid rows."""
    raw_df = read_csv(
        spark, paths, header=False, schema="x string, y string", delimiter=delimiter
    )
    coordinates = raw_df.select(_parse_coordinates(col("x"), col("y"))).dropna()
    return coordinates.selectExpr("double(x) AS x", "double(y) AS y")


def with_coordinates(lines: DataFrame) -> DataFrame:
    """Add decimal ``x`` and ``y`` columns from each line's first two fields, null where invalid."""
    coordinates = _parse_coordinates(get("_fields", 0), get("_fields", 1))
    return _with_fields(lines).select(*lines.columns, coordinates)


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "_fields", prevent_inlining(text.split_csv_line(col("line_text")))
    )


def _parse_coordinates(x: Column, y: Column) -> Column:
    """Parse ``x`` and ``y`` in a Spark generator so filter pushdown does not repeat the parsing."""
    x, y = (
        text.parse_decimal(field, COORDINATE_PRECISION, COORDINATE_SCALE)
        for field in (x, y)
    )
    return inline(array(struct(x.alias("x"), y.alias("y"))))


def _validate_fields(df: DataFrame, schema: str) -> DataFrame:
    """Replace the string array ``_fields`` with ``n_fields``, ``record`` and ``reason``."""
    fields = StructType.fromDDL(schema).fields
    parsed_values = (
        text.parse(get("_fields", i), field.dataType.simpleString()).alias(field.name)
        for i, field in enumerate(fields)
    )
    has_parse_error = " OR ".join(
        f"(_fields[{i}] != '' AND record.{quoted(field.name)} IS NULL)"
        for i, field in enumerate(fields)
    )
    reason = (
        when(col("n_fields") < len(fields), "too_few_fields")
        .when(col("n_fields") > len(fields), "too_many_fields")
        .when(expr(has_parse_error), "bad_number")
    )
    return (
        df.withColumn("n_fields", size("_fields"))
        .withColumn("record", prevent_inlining(struct(*parsed_values)))
        .withColumn("reason", reason)
        .drop("_fields")
    )
