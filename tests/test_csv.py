"""Test CSV parsing and ingestion with synthetic lines, many of them deliberately malformed."""

import csv as standard_csv
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit

from tallymap.functions import text
from tallymap.plans import ingest
from tallymap.session import create_small_dataframe
from tallymap.sources import csv, deliveries
from tests.awkward_rows import TABLES
from tests.support import assert_same_rows, collect_tuples, write_files


def test_split_csv_line_matches_stdlib_on_all_short_lines(spark):
    lines = ["".join(line) for n in range(1, 7) for line in product('a," ', repeat=n)]
    df = create_small_dataframe(spark, [[line] for line in lines], "line string")
    for line, fields in collect_tuples(
        df.select("line", text.split_csv_line(col("line")))
    ):
        assert fields == next(standard_csv.reader([line])), line


def test_long_quoted_field_is_not_truncated(spark):
    df = create_small_dataframe(spark, [['1,"' + 'a,""' * 50_000 + '"']], "line string")
    assert df.select(text.split_csv_line(col("line"))).first()[0] == [
        "1",
        'a,"' * 50_000,
    ]


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        (" -1.25e1 ", Decimal("-12.5")),
        ("0.000000000000000000005", Decimal("1e-20")),
        ("-0.0000000000000000000049", 0),
        ("0e999", 0),
        ("1e-999999999", 0),
        ("1e999999999", None),
        ("9999.999999999999999999995", None),
        ("1d", None),
        ("1\n", None),
        ("Infinity", None),
    ],
)
def test_parse_decimal(spark, field, expected):
    assert (
        spark.range(1).select(text.parse_decimal(lit(field), 24, 20)).first()[0]
        == expected
    )


def test_drop_malformed_is_unaffected_by_column_pruning(spark, tmp_path):
    (tmp_path / "dirty.csv").write_text('a,b,c\n1,"x,y",3\n2,x\n3,x,3,4\n4,,\n')
    df = csv.read_csv(spark, str(tmp_path), drop_malformed=True)
    assert df.count() == 2
    assert collect_tuples(df.select("a")) == [(1,), (4,)]


def test_headerless_files_yield_string_columns(spark, tmp_path):
    (tmp_path / "points.csv").write_text("1.10;2\n")
    df = csv.read_csv(spark, str(tmp_path), header=False, delimiter=";")
    assert [row.asDict() for row in df.collect()] == [{"_c0": "1.10", "_c1": "2"}]


def test_reports_inferred_schema_and_widens_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,code,day,views\n1,007,2024-02-29,\n2,"",,\n3,,,\n'
    )
    schema = "id bigint, code string, day date, views int, absent int"
    df, inferred_schema = csv.read_with_inferred_schema(spark, str(tmp_path), schema)
    assert (
        inferred_schema.simpleString()
        == "struct<id:int,code:int,day:date,views:string>"
    )
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "string", "date", "int"]
    expected = [
        (1, "007", date(2024, 2, 29), None),
        (2, "", None, None),
        (3, None, None, None),
    ]
    assert_same_rows(df, expected)


def test_passenger_file_load_matches_line_table_load(spark, awkward_dir, tmp_path):
    folder = write_files(tmp_path, TABLES["passenger_lines"])
    passengers = deliveries.load_passengers(spark, f"{folder}/dirty.csv")
    assert passengers.count() == 5
    assert_same_rows(
        passengers, collect_tuples(ingest.passenger_csv_load(spark, awkward_dir))
    )


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Ticket,Age,Sex\nT-1,4.5,male\nT-2,old,male\nT-3,9\n"
    )
    schema = "Name string, Sex string, Age double"
    df = csv.read_well_formed(spark, str(tmp_path), schema, optional=["Name"])
    assert collect_tuples(df) == [(None, "male", 4.5)]
    with pytest.raises(ValueError, match="lacks.*Name"):
        csv.read_well_formed(spark, str(tmp_path), schema)


def test_mismatched_headers_across_files_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Age,Fare\n1,2\n")
    (tmp_path / "b.csv").write_text("Fare,Age\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        csv.read_well_formed(spark, str(tmp_path), "Age int, Fare int").collect()


def test_load_counts_accepts_header_aliases(spark, tmp_path):
    (tmp_path / "views.csv").write_text("video_id,count,date\n7,12,2015-01-02\n")
    row = deliveries.load_counts(spark, str(tmp_path)).first()
    assert row.asDict() == {
        "video_id": 7,
        "view_count": 12,
        "view_date": date(2015, 1, 2),
    }


@pytest.mark.parametrize("language", ['a, ""b""', "two\nlines"])
def test_feature_file_is_splittable_unless_multiline(
    spark, tmp_path, set_option, language
):
    set_option("spark.sql.files.maxPartitionBytes", "1k")
    lines = "".join(f'{video_id},"{language}"\n' for video_id in range(300))
    (tmp_path / "features.csv").write_text(f"video_id,video_language\n{lines}")
    features = deliveries.load_features(spark, str(tmp_path))
    assert_same_rows(
        features, [(video_id, language.replace('""', '"')) for video_id in range(300)]
    )
    assert (features.rdd.getNumPartitions() > 1) == ("\n" not in language)


def test_point_file_load_matches_line_table_load(spark, awkward_dir, tmp_path):
    decimal_points = collect_tuples(
        ingest.point_csv_load(spark, awkward_dir).filter("is_point").select("x", "y")
    )
    points = csv.read_points(spark, write_files(tmp_path, TABLES["point_lines"]))
    assert sorted(collect_tuples(points)) == sorted(
        (float(x), float(y)) for x, y in decimal_points
    )


def test_rejected_lines_are_quarantined(spark, awkward_dir, tmp_path):
    rejected_df = ingest.passenger_csv_rejects(
        spark, awkward_dir, f"{tmp_path}/quarantine"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), collect_tuples(rejected_df)
    )
    n_data_lines = sum(
        line_no > 1 and line != "" for _, _, line_no, line in TABLES["passenger_lines"]
    )
    assert (
        rejected_df.count() + ingest.passenger_csv_load(spark, awkward_dir).count()
        == n_data_lines
    )
