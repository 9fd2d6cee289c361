"""Test jobs end to end, from input files on disk to output tables and reports."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from tallymap.__main__ import main
from tallymap.jobs import maps, survival, videos
from tallymap.operators.spatial.sql import spatial_sql
from tallymap.plans import maps as map_queries
from tallymap.plans import video_profile_sql, video_trends_sql
from tallymap.session import create_small_dataframe
from tallymap.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.awkward_rows import TABLES
from tests.shapefile_bytes import build_dbf, make_shell, build_shp
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    collect_tuples,
    write_files,
)

VIDEO_TABLES = {"buckets", "master", "test_predictions", "residuals", "ranking"}
VIDEO_REPORTS = {
    "column_statistics": video_profile_sql.COLUMN_STATISTICS,
    "null_counts": video_profile_sql.NULL_AUDIT,
    "bucket_sizes": video_trends_sql.BUCKET_SIZES,
    "hot_video_statistics": video_trends_sql.HOT_STATISTICS,
    "hot_video_mix": video_trends_sql.HOT_MIX,
    "bucket_ages": video_trends_sql.AGE_DISTRIBUTION,
}


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_recommend_videos(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    table_names = ("video_counts", "video_features")
    for name in table_names:
        pyarrow.csv.write_csv(
            pq.read_table(f"{folder}/{name}.parquet"), tmp_path / name
        )
    output = videos.recommend_videos(
        spark, *(f"{tmp_path}/{name}" for name in (*table_names, "out"))
    )

    output_names = {path.name for path in (tmp_path / "out").iterdir()}
    assert output_names == {*VIDEO_TABLES, "model", "reports"}
    for name, statement in VIDEO_REPORTS.items():
        assert_matches_sql(output.reports[name], statement, folder)
    master = output.tables["master"]
    assert_matches_sql(master.drop("is_test"), video_trends_sql.MASTER_TABLE, folder)
    metrics = output.reports["test_error"].first()
    assert metrics.n_scored == output.tables["test_predictions"].count()
    assert metrics.rmse < 0.05
    profile = output.reports["prediction_profile"].where("column_name = 'prediction'")
    assert_same_rows(
        profile.select("row_set", "n_values"), [("test", metrics.n_scored), ("rest", 0)]
    )

    ranking = sorted(output.tables["ranking"].collect(), key=lambda row: row.place)
    assert [row.place for row in ranking] == list(range(1, len(ranking) + 1))
    assert ranking == sorted(
        ranking, key=lambda row: (-row.mean_prediction, row.video_id)
    )
    split_counts = Counter(
        video_id
        for video_id, _ in collect_tuples(
            master.select("video_id", "is_test").distinct()
        )
    )
    complete_videos_sql = f"""SELECT video_id, bucket FROM ({video_trends_sql.BUCKETS})
        JOIN (FROM video_features WHERE COLUMNS(*) IS NOT NULL) USING (video_id)
        WHERE count_mean IS NOT NULL"""
    expected = [
        row
        for row in collect_tuples(run_sql(complete_videos_sql, folder))
        if split_counts[row[0]] == 2
    ]
    assert_same_rows([(row.video_id, row.bucket) for row in ranking], expected)


def test_classify_survival(spark, data_dir, tmp_path):
    input_dir = write_files(
        tmp_path, collect_tuples(pq.read_table(f"{data_dir}/passenger_lines.parquet"))
    )
    output = survival.classify_survival(spark, input_dir)
    matrix = output.reports["confusion_matrix"].toPandas()
    assert len(matrix) == 4
    assert (
        matrix.n_test.sum()
        == output.tables["test_scores"].dropna(subset="prediction").count()
    )
    assert 0.25 < matrix.n_test.sum() / (matrix.n_label.sum() / 2) < 0.35
    assert (
        matrix.n_test[matrix.label == matrix.prediction].sum() / matrix.n_test.sum()
        > 0.7
    )
    assert output.reports["settings"].count() == 100
    assert output.reports["best_setting"].first().mean_roc_area > 0.8
    assert (
        output.reports["ports"].toPandas().n_rows.sum()
        == output.tables["passengers"].count()
    )


def test_survival_split_is_independent_of_row_order(spark, tmp_path_factory):
    header = "Survived,Pclass,Sex,Age,SibSp,Parch,Fare,Embarked"
    lines = [f"{i % 2},1,male,{i // 4},0,0,9,S" for i in range(60)]
    test_sets = []
    for ordered_lines in (lines, lines[::-1]):
        csv_path = tmp_path_factory.mktemp("lines") / "passengers.csv"
        csv_path.write_text("\n".join([header, *ordered_lines]))
        scores = survival.classify_survival(spark, str(csv_path)).tables["test_scores"]
        test_sets.append(sorted(collect_tuples(scores.select("label", "age"))))
    assert test_sets[0] == test_sets[1] != []


def test_classify_hot_videos_matches_reference_model(spark, data_dir):
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("video_counts", "video_features")
    )
    output = videos.classify_hot_videos(spark, *input_dfs)
    features_sql = f"""SELECT video_id, (rating = 3)::int AS hot, video_length, video_language,
            video_quality, video_upload_date - DATE '1970-01-01' AS days
        FROM (FROM video_features WHERE COLUMNS(*) IS NOT NULL)
        LEFT JOIN ({video_trends_sql.BUCKETS}) USING (video_id)"""
    scores = output.tables["scores"].toPandas()
    scores = scores.merge(run_sql(features_sql, data_dir).to_pandas(), "outer")
    assert list(scores.label.fillna(-1)) == list(scores.hot.fillna(-1))
    assert not scores.is_test[scores.label.isna()].any()

    input_dfs = scores[["video_length", "days", "video_language", "video_quality"]]
    x = pd.get_dummies(input_dfs).to_numpy(float)
    is_train = scores.label.notna() & ~scores.is_test
    coefficients, intercept = brute_force.fit_logistic(
        x[is_train], scores.label[is_train]
    )
    expected = 1 / (1 + np.exp(-x @ coefficients - intercept))
    assert list(scores.probability) == pytest.approx(expected, abs=2e-3)
    auc = brute_force.roc_area(
        scores.label[scores.is_test], scores.probability[scores.is_test]
    )
    assert output.reports["test_roc_area"].first().roc_area == pytest.approx(auc)


def test_points_in_polygons_reads_shapefile_directories(spark, tmp_path):
    input_dir = tmp_path / "map sheets"
    for path, content in TABLES["shape_files"]:
        (input_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / path).write_bytes(content)
    output = maps.points_in_polygons(
        spark, f"{input_dir}/polygons", f"{input_dir}/points/"
    )
    pair_prefix = ("polygons/a.shp", 1, "points/a.shp")
    assert_same_rows(
        output.tables["pairs"],
        [(*pair_prefix, 1, 0.5, 0.5), (*pair_prefix, 4, 4.0, 4.0)],
    )
    assert collect_tuples(output.reports["pair_count"]) == [(2,)]
    wkt_df = spark.sql("SELECT wkt FROM shapefile_points WHERE record_no = 1")
    assert collect_tuples(wkt_df) == [("POINT (0.5 0.5)",)]
    polygons, points = (
        spatial_sql(
            spark, f"SELECT *, ST_GeomFromWKT(wkt) AS shape FROM shapefile_{view}"
        )
        for view in ("polygons", "points")
    )
    containment_sql = "SELECT spots.NAME FROM areas, spots WHERE ST_Contains(areas.shape, spots.shape)"
    assert (
        spatial_sql(spark, containment_sql, areas=polygons, spots=points)
        .dropna()
        .count()
        == 2
    )


def test_summarise_polygons_aggregates_point_attributes(spark):
    # Synthetic records: a polygon with points, a null shape, a deleted polygon and one with no DBF row.
    square = [make_shell(0, 0, 9, 9)]
    distant_square = [make_shell(20, 20, 30, 30)]
    polygon_rows = [(name, "7", "", "", "") for name in ("Lake", "Nothing", "Gone")]
    point_rows = [
        ("low", "", "1.0", "20240301", "y"),
        ("", "", "5.5", "20240105", "F"),
        ("tied", "", "5.5", "", "T"),
        ("edge", "", "9.0", "20250101", "T"),
    ]
    polygons, points = (
        create_small_dataframe(
            spark,
            [("a.shp", build_shp(shapes)), ("a.dbf", dbf_bytes)],
            SCHEMAS["shape_files"],
        )
        for shapes, dbf_bytes in [
            (
                [square, None, square, distant_square],
                build_dbf(polygon_rows, deleted=[3]),
            ),
            ([(1, 1), (2, 2), (2, 2), (9, 3), (4, 4)], build_dbf(point_rows)),
        ]
    )
    assert_same_rows(
        maps.summarise_polygons(spark, polygons, points).tables["polygons"],
        [
            ("a.shp", 1, "Lake", 7, 4, 2, date(2024, 3, 1), 5.5, None),
            ("a.shp", 4, None, None, 0, 0, None, None, None),
        ],
    )


def test_shapefile_containment_matches_brute_force(spark, data_dir):
    pairs = map_queries.shapefile_containment(spark, data_dir)
    polygons, points = (
        spark.table(view)
        .select("file_path", "record_no", "geometry.*")
        .dropna(subset="kind")
        for view in ("shapefile_polygons", "shapefile_points")
    )
    points = collect_tuples(points.select("file_path", "record_no", "xmin", "ymin"))
    expected = [
        (path, record_no, *point)
        for path, record_no, _, parts, xmin, ymin, xmax, ymax in polygons.collect()
        for point in points
        if xmin <= point[2] <= xmax and ymin <= point[3] <= ymax
        if brute_force.locate([ring for part in parts for ring in part], *point[2:])
        == "inside"
    ]
    assert expected
    assert_same_rows(pairs, expected)


def test_close_points_within_and_between_datasets(spark, tmp_path):
    (tmp_path / "a.csv").write_text("0,0\n0,0\n2,0\nx,y\n")
    (tmp_path / "b.csv").write_text("2,2.5\n")
    first_path = f"{tmp_path}/a.csv"
    second_path = f"{tmp_path}/b.csv"
    self_join_output = maps.close_points(spark, first_path, first_path)
    assert_same_rows(
        self_join_output.tables["pairs"], [(0.0,) * 5] * 4 + [(2.0, 0.0, 2.0, 0.0, 0.0)]
    )
    assert collect_tuples(self_join_output.reports["pair_count"]) == [(5,)]
    join_output = maps.close_points(spark, first_path, second_path, radius=3)
    assert_same_rows(join_output.tables["pairs"], [(2.0, 0.0, 2.0, 2.5, 2.5)])
    assert (
        spark.table("first_points").count(),
        spark.table("second_points").count(),
    ) == (3, 1)


@pytest.mark.parametrize(
    ("lines", "ring"),
    [
        ("1,2\n3,-4\n99,none\n", [(1, -4), (1, 2), (3, 2), (3, -4), (1, -4)]),
        ("1,2\n", [(1, 2)] * 5),
        ("x,y\n", []),
    ],
)
def test_point_envelope(spark, tmp_path, lines, ring):
    (tmp_path / "points.csv").write_text(lines)
    actual = collect_tuples(
        maps.point_envelope(spark, str(tmp_path)).reports["envelope"]
    )
    assert sorted(actual) == [
        (vertex_no, *vertex) for vertex_no, vertex in enumerate(ring, 1)
    ]


def test_non_empty_output_folder_raises_before_reading_input(spark, tmp_path):
    (tmp_path / "earlier result").touch()
    with pytest.raises(FileExistsError):
        maps.close_points(spark, "absent", "absent", output_folder=str(tmp_path))


@pytest.mark.usefixtures("spark")
def test_cli_runs_job_and_prints_reports(tmp_path, capsys):
    csv_path = tmp_path / "points.csv"
    csv_path.write_text("0,0\n3,0\n")
    main(
        [
            "close-points",
            str(csv_path),
            str(csv_path),
            "--radius=4",
            f"--output={tmp_path}/out",
        ]
    )
    assert "|      4|" in capsys.readouterr().out
    assert pq.read_table(tmp_path / "out" / "pairs").num_rows == 4
