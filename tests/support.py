"""Helpers for building small tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymap.sources.tables import SCHEMAS

ALL_PAIRS_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def write_rows(path, table, rows):
    """Write tuples as one Parquet file with the named table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir, **tables):
    for table, rows in tables.items():
        write_rows(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)


def write_files(output_dir, lines):
    """Append each row's text to the file named in that row, in line number order."""
    for _, filename, _, text in sorted(lines, key=lambda line: line[2]):
        with open(output_dir / filename, "a", encoding="utf-8") as file:
            print(text, file=file)
    return str(output_dir)


def run_sql(statement, data_dir):
    """Run DuckDB SQL against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def collect_tuples(table):
    """Return the rows of a DataFrame or Arrow table as a list of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with floats equal to nine digits."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_tuples(actual), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, statement, data_dir):
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, collect_tuples(expected))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_all_pairs_join(df):
    assert not [name for name in ALL_PAIRS_JOINS if name in get_executed_plan(df)]


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]


def _values_match(found, wanted):
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
