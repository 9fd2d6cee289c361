"""Test shapefile ingestion with synthetic files, some of them deliberately corrupted."""

import random
import struct
from datetime import date

import pytest

from tallymap.functions.geometry import st_as_text, st_geom_from_wkt
from tallymap.plans import ingest
from tallymap.session import create_small_dataframe
from tallymap.sources import shapefile
from tallymap.sources.tables import SCHEMAS, read_table
from tests.shapefile_bytes import build_dbf, make_hole, make_shell, build_shp
from tests.support import assert_same_rows, collect_tuples

POINTS = [(float(i), i / 7) for i in range(1, 8)]
ROWS = [(f"point {i}", str(i), "", "", "") for i in range(1, 8)]


@pytest.fixture
def files(spark):
    return lambda contents: create_small_dataframe(
        spark, contents.items(), SCHEMAS["shape_files"]
    )


def test_attributes_are_typed_and_invalid_values_are_null(files):
    rows = [
        ("Łäke", "   -12", "   119.9", "20240229", "y"),
        ("", "", "", "", "?"),
        (b"\xff\xfe", "1.5", "*******", "20230229", "f"),
    ]
    shapes = shapefile.read_shapes(
        files({"a.shp": build_shp(POINTS[:4]), "a.dbf": build_dbf(rows)})
    )
    assert_same_rows(
        shapes.select("record_no", "NAME", "CODE", "HEIGHT", "SURVEYED", "ACTIVE"),
        [
            (1, "Łäke", -12, 119.9, date(2024, 2, 29), True),
            (2, None, None, None, None, None),
            (3, None, None, None, None, False),
            (4, None, None, None, None, None),
        ],
    )


def test_decodes_attributes_with_explicit_charset(files):
    contents = {
        "a.shp": build_shp(POINTS[:1]),
        "a.dbf": build_dbf([("Läke".encode("latin-1"), *ROWS[0][1:])]),
    }
    assert (
        shapefile.read_shapes(files(contents), charset="ISO-8859-1").first().NAME
        == "Läke"
    )


def test_decodes_each_file_with_its_cpg_encoding(files):
    encoding_cases = [
        (b"ANSI 1251\r\n", "Озеро".encode("cp1251"), "Озеро"),
        (b"88592", "Łąka".encode("iso8859-2"), "Łąka"),
        (b"Shift_JIS", "湖".encode("shift_jis"), "湖"),
        (b"65001", "Łąka".encode(), "Łąka"),
        (b"\xff\0 no such page", "Łąka".encode(), "Łąka"),
        (b"1252", b"\x81", None),
    ]
    contents = {}
    for i, (code_page, encoded_name, _) in enumerate(encoding_cases):
        contents[f"{i}.shp"], contents[f"{i}.cpg"] = build_shp(POINTS[:1]), code_page
        contents[f"{i}.dbf"] = build_dbf([(encoded_name, str(i), "", "", "")])
    shapes = shapefile.read_shapes(files(contents)).select("CODE", "NAME")
    assert_same_rows(
        shapes, [(i, name) for i, (_, _, name) in enumerate(encoding_cases)]
    )


def test_merges_attribute_schemas_across_files(files):
    contents = {
        "a.dbf": build_dbf([], fields=[("SIZE", "N", 4, 0), ("KIND", "L", 1, 0)]),
        "b.dbf": build_dbf(
            [], fields=[("SIZE", "N", 4, 1), ("KIND", "D", 8, 0), ("ID", "N", 9, 0)]
        ),
    }
    expected = {"SIZE": "double", "KIND": "string", "ID": "bigint"}
    assert shapefile.infer_attribute_types(files(contents)) == expected


@pytest.mark.parametrize("records_per_run", [1, 3, 100])
def test_shapes_align_with_attributes_for_any_chunk_size(files, records_per_run):
    contents = {
        "a.shp": build_shp(POINTS)[:-1],
        "a.dbf": build_dbf(ROWS[:5], deleted=[3, 5])[:-2],
    }
    shapes = shapefile.read_shapes(files(contents), {"CODE": "int"}, records_per_run)
    assert_same_rows(
        shapes.select("record_no", "geometry.xmin", "CODE"),
        [(1, 1.0, 1), (2, 2.0, 2), (4, 4.0, 4), (5, 5.0, None), (6, 6.0, None)],
    )


def test_hole_is_assigned_to_smallest_enclosing_shell(files):
    outer_shell = make_shell(0, 0, 20, 20)
    nested_shell = make_shell(5, 5, 15, 15)
    disjoint_shell = make_shell(30, 0, 40, 10)
    outer_hole = make_hole(2, 2, 18, 18)
    nested_hole = make_hole(8, 8, 9, 9)
    touching_hole = [(30, 5), (35, 2), (35, 8), (30, 5)]
    contents = {
        "a.shp": build_shp(
            [
                [
                    nested_hole,
                    outer_shell,
                    nested_shell,
                    disjoint_shell,
                    touching_hole,
                    outer_hole,
                ]
            ]
        )
    }
    row = shapefile.read_shapes(files(contents)).first()
    assert (row.geometry.kind, row.n_shells, row.n_holes) == ("MULTIPOLYGON", 3, 3)
    assert row.geometry.polygons == [
        [outer_shell, outer_hole],
        [nested_shell, nested_hole],
        [disjoint_shell, touching_hole],
    ]


def test_rings_are_preserved_when_all_are_anticlockwise(files):
    row = shapefile.read_shapes(
        files({"a.shp": build_shp([[make_hole(0, 0, 1, 1)]])})
    ).first()
    assert (row.geometry.kind, row.geometry.polygons) == (
        "POLYGON",
        [[make_hole(0, 0, 1, 1)]],
    )


def test_z_values_are_ignored_and_unsupported_or_invalid_shapes_have_null_geometry(
    files,
):
    point_z = struct.pack("<i4d", 11, 1, 2, 3, 4)
    polyline = struct.pack("<i40x", 3)
    malformed_polygon = struct.pack("<i32xiii", 5, 1, 10**9, 0)
    shapes = shapefile.read_shapes(
        files({"a.shp": build_shp([point_z, polyline, malformed_polygon, None])})
    )
    expected = [(1, 11, 2.0), (2, 3, None), (3, 5, None), (4, 0, None)]
    assert_same_rows(
        shapes.select("record_no", "shape_type", "geometry.ymax"), expected
    )


def test_audit_reports_file_status_and_record_counts(files):
    contents = {
        "ok.shp": build_shp([None, *POINTS]),
        "ok.shx": b"",
        "ok.dbf": build_dbf(ROWS, deleted=[1, 7]),
        "cut.shp": build_shp(POINTS)[:-3],
        "cut.dbf": build_dbf(ROWS, deleted=[7])[:-5],
        "bad.shp": b"made-up error page " * 9,
        "bad.dbf": b"made-up error page " * 9,
        "lone.shx": b"",
        "ignored.SHP": build_shp(POINTS),
        "ignored.cpg": b"UTF-8",
    }
    assert_same_rows(
        shapefile.audit_files(files(contents)),
        [
            ("ok", True, True, "ok", 8, 1, 7, 2),
            ("cut", False, True, "truncated", 6, 0, 6, 0),
            ("bad", False, True, "invalid", 0, 0, 0, 0),
            ("lone", True, False, "missing", 0, 0, 0, 0),
        ],
    )


def test_random_corruption_does_not_fail_job(files):
    rng, contents = random.Random(3), {}
    valid_files = {
        "shp": build_shp(
            [[make_shell(0, 0, 9, 9), make_hole(1, 1, 2, 2)], *POINTS[:2]]
        ),
        "dbf": build_dbf(ROWS[:3]),
    }
    for i in range(600):
        for extension, content in valid_files.items():
            corrupted = bytearray(content)
            for _ in range(6):
                corrupted[rng.randrange(len(corrupted))] = rng.choice(
                    [0, 1, 13, 127, 255]
                )
            contents[f"{i}.{extension}"] = bytes(
                corrupted[: rng.randrange(2 * len(corrupted))]
            )
    n_shapes = len(shapefile.read_shapes(files(contents), {"NAME": "string"}).collect())
    assert (
        0
        < n_shapes
        <= sum(
            row.n_records for row in shapefile.audit_files(files(contents)).collect()
        )
    )


def test_sample_shapes_round_trip_through_wkt(spark, data_dir):
    shapes = shapefile.read_shapes(
        read_table(spark, data_dir, "shape_files"), attributes={}
    )
    wkt_df = shapes.withColumn("wkt", st_as_text("geometry"))
    round_trip_df = wkt_df.select("geometry", st_geom_from_wkt("wkt"))
    rows = round_trip_df.collect()
    assert {shape.kind for shape, _ in rows if shape} == {
        "POINT",
        "POLYGON",
        "MULTIPOLYGON",
    }
    assert all(shape == parsed_shape for shape, parsed_shape in rows)


def test_load_wkt_and_audit_are_consistent_on_sample_files(spark, data_dir, tmp_path):
    audit_rows = (
        ingest.shapefile_audit(spark, data_dir).filter("shp_status = 'ok'").collect()
    )
    loaded_df = ingest.shapefile_load(spark, data_dir, f"{tmp_path}/shapes")
    record_counts = dict(collect_tuples(loaded_df.groupBy("file_path").count()))
    assert all(
        record_counts[f"{row.base_path}.shp"] == row.n_records - row.n_deleted
        for row in audit_rows
    )
    assert "geometry" in spark.read.parquet(f"{tmp_path}/shapes").columns

    key_columns = ["file_path", "record_no", "kind"]
    wkt_df = ingest.shapefile_to_wkt(spark, data_dir)
    assert_same_rows(
        wkt_df.select(*key_columns),
        collect_tuples(loaded_df.select(*key_columns).dropna()),
    )
