"""Test that spatial SQL rewritten to grid joins returns the same results as plain Spark SQL."""

import pytest

from tallymap.functions.geometry import register_sql_functions
from tallymap.operators.spatial.joins import spatial_join
from tallymap.operators.spatial.sql import spatial_sql
from tallymap.plans import maps, maps_sql
from tallymap.sources import wkt
from tallymap.sources.tables import read_table
from tests.support import (
    assert_no_all_pairs_join,
    assert_same_rows,
    run_sql,
    collect_tuples,
)

CONTAINS_JOIN_CLAUSE = "FROM areas a, spots s WHERE ST_Contains(a.geometry, s.spot)"

GRID_JOIN_QUERIES = [
    "select * from areas, spots where ST_Contains(areas.geometry, spots.spot) ",
    "SELECT zone_id, point_id FROM spots, areas WHERE st_contains(geometry, spot);",
    """SELECT a.*, s.x FROM areas AS a INNER JOIN spots AS s -- or not
       ON ST_Contains(a.geometry, s.spot) WHERE s.x > 3 OR s.y > 3""",
    """SELECT a.point_id, b.point_id AS other FROM spots a, spots b
       WHERE ST_Distance(a.spot,b.spot) < 2 AND a.x BETWEEN 0 AND 4""",
    "SELECT count(*) FROM spots other JOIN spots b ON ST_Distance(b.spot, other.spot) <= 2.0",
    """SELECT zone_name, count(*) FROM areas a CROSS JOIN spots s
       WHERE ST_Contains(a.geometry, s.spot) AND point_tag != ') or (' GROUP BY 1 ORDER BY 1""",
    """SELECT a.zone_id, t.point_tag FROM areas a JOIN spots s ON ST_Contains(a.geometry, s.spot)
       LEFT JOIN spots t ON t.point_id = s.point_id + 100""",
    f"SELECT point_id FROM spots WHERE point_id IN (SELECT point_id {CONTAINS_JOIN_CLAUSE} AND zone_id = 3)",
    f"SELECT * {CONTAINS_JOIN_CLAUSE} UNION ALL SELECT * FROM areas JOIN spots ON zone_id = point_id",
    f"SELECT struct(*) AS pair {CONTAINS_JOIN_CLAUSE}",
    f"SELECT count(*) {CONTAINS_JOIN_CLAUSE} AND CASE WHEN s.x > 2 THEN true END",
    "SELECT zone_id, point_id FROM areas LEFT JOIN spots ON ST_Contains(geometry, spot) AND x > 1",
    "SELECT zone_id, point_id FROM areas, spots WHERE ST_Distance(geometry, spot) < 2",
    "SELECT zone_id, point_id FROM spots, areas WHERE ST_Distance(geometry, spot) <= 1",
]

REJECTED_QUERIES = [
    f"SELECT count(*) {CONTAINS_JOIN_CLAUSE} OR x = 11",
    f"SELECT count(*) {CONTAINS_JOIN_CLAUSE} AND y > 0 OR x = 11",
    "SELECT count(*) FROM areas, spots WHERE NOT ST_Contains(geometry, spot)",
    "SELECT count(*) FROM areas, spots WHERE ST_Contains(geometry, spot) = false",
    "SELECT count(*) FROM areas JOIN spots ON (ST_Contains(geometry, spot))",
    "SELECT count(*) FROM areas RIGHT JOIN spots ON ST_Contains(geometry, spot)",
    "SELECT count(*) FROM areas, spots WHERE ST_Contains(geometry, ST_Point(x + 1, y))",
    "SELECT count(*) FROM spots a, spots b WHERE ST_Distance(a.spot, b.spot) < 1 + 1",
    "SELECT count(*) FROM spots a, spots b WHERE 2 > ST_Distance(a.spot, b.spot)",
    "SELECT count(*) FROM `areas`, spots WHERE ST_Contains(geometry, spot)",
    "SELECT count(*) FROM areas, (SELECT * FROM spots) WHERE ST_Contains(geometry, spot)",
    "SELECT * FROM spots WHERE NOT EXISTS (SELECT 1 FROM areas WHERE ST_Contains(geometry, spot))",
    f"WITH spots AS (SELECT ST_Point(id, 5) AS spot FROM range(9)) SELECT count(*) {CONTAINS_JOIN_CLAUSE}",
    """SELECT count(*) FROM areas a JOIN spots s ON ST_Contains(a.geometry, s.spot)
       JOIN spots t ON ST_Distance(s.spot, t.spot) < 2""",
    f"CREATE TEMP VIEW refused AS SELECT zone_id {CONTAINS_JOIN_CLAUSE} OR x = 11",
]

PASSTHROUGH_QUERIES = [
    "SELECT count(*) FROM spots a, areas WHERE ST_Distance(a.spot, ST_Point(0, 0)) < 2",
    "SELECT count(*) FROM areas JOIN spots ON zone_id = point_id AND ST_Contains(geometry, spot)",
    "SELECT 'FROM areas, spots WHERE ST_Contains(geometry, spot)', 'ST_Envelope_Aggr(spot)'",
]


@pytest.fixture(scope="module", autouse=True)
def views(spark, awkward_dir):
    register_sql_functions(spark)
    wkt.with_geometry(
        read_table(spark, awkward_dir, "map_zones")
    ).createOrReplaceTempView("areas")
    points_df = read_table(spark, awkward_dir, "map_points").filter(
        "point_tag IS DISTINCT FROM 'pile'"
    )
    points_df.selectExpr("*", 'ST_Point(x, y, "tag") AS spot').createOrReplaceTempView(
        "spots"
    )


@pytest.mark.parametrize("statement", GRID_JOIN_QUERIES)
def test_spatial_predicates_are_rewritten_to_grid_joins(spark, statement):
    result_df = spatial_sql(spark, statement)
    expected_df = spark.sql(statement)
    assert_no_all_pairs_join(result_df)
    assert result_df.columns == expected_df.columns
    assert (
        sorted(map(repr, result_df.collect()))
        == sorted(map(repr, expected_df.collect()))
        != []
    )


@pytest.mark.parametrize("statement", PASSTHROUGH_QUERIES)
def test_passthrough_queries_match_spark_sql(spark, statement):
    assert spatial_sql(spark, statement).collect() == spark.sql(statement).collect()


@pytest.mark.parametrize("statement", REJECTED_QUERIES)
def test_rejects_plans_with_all_pairs_join(spark, statement):
    with pytest.raises(ValueError, match="all pairs"):
        spatial_sql(spark, statement)


def test_view_over_spatial_join_remains_queryable(spark):
    session = spark.newSession()
    for name, geometry_expr in [
        ("areas", "ST_MakeEnvelope(0, 0, id, id)"),
        ("spots", "ST_Point(id, id)"),
    ]:
        spatial_sql(
            session,
            f"CREATE TEMP VIEW {name} AS SELECT id, {geometry_expr} AS g FROM range(4)",
        )
    pairs_sql = "SELECT a.id AS area, s.id AS spot FROM areas a, spots s WHERE ST_Contains(a.g, s.g)"
    spatial_sql(session, f"CREATE TEMP VIEW hits AS {pairs_sql}")
    assert_no_all_pairs_join(session.table("hits"))
    assert_same_rows(session.table("hits"), [(2, 1), (3, 1), (3, 2)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("relation", "condition"),
    [
        ("within", "ST_Contains(geometry, spot)"),
        (1.5, "ST_Distance(geometry, spot) < 1.5"),
    ],
)
def test_each_join_type_can_be_registered_as_view(spark, how, relation, condition):
    points_df = spark.table("spots")
    zones_df = spark.table("areas")
    joined_df = spatial_join(points_df, zones_df, ("spot", "geometry"), relation, how)
    result_df = spatial_sql(
        spark, "WITH own AS (FROM `joined` SELECT *) TABLE own", joined=joined_df
    )
    expected_df = spark.sql(
        f"SELECT * FROM spots {how.replace('_', ' ')} JOIN areas ON {condition}"
    )
    assert_no_all_pairs_join(result_df)
    assert (
        sorted(map(repr, result_df.collect()))
        == sorted(map(repr, expected_df.collect()))
        != []
    )


def test_self_join_suffixes_right_columns_and_requires_points_on_one_side(spark):
    points_df = spark.table("spots").select("point_id", "spot")
    zones_df = spark.table("areas")
    joined_df = spatial_join(points_df, points_df, ("spot", "spot"), 2)
    assert joined_df.columns == ["point_id", "spot", "point_id_right", "spot_right"]
    with pytest.raises(ValueError, match="two polygons"):
        spatial_join(zones_df, zones_df, relation=2)


def test_distance_join_finds_2998_pairs_on_1000_point_diagonal(spark):
    points_sql = """SELECT ST_Point(cast(id + 0.1 AS Decimal(24,20)),
        cast(id + 100.1 AS Decimal(24,20)), "tag") AS shape FROM range(1, 1001)"""
    diagonal_df = spatial_sql(spark, points_sql)
    statement = "select * from one, two where ST_Distance(one.shape,two.shape) < 2"
    assert (
        spatial_sql(spark, statement, one=diagonal_df, two=diagonal_df).count() == 2_998
    )


def test_envelope_aggregate_accepts_nested_expressions(spark):
    statement = """SELECT ST_AsText(ST_Envelope_Aggr(ST_Point(cast(id AS Decimal(24,20)), -id)))
        FROM range(1, 4)"""
    expected = "POLYGON ((1.0 -3.0, 1.0 -1.0, 3.0 -1.0, 3.0 -3.0, 1.0 -3.0))"
    assert spatial_sql(spark, statement).first()[0] == expected


def test_replaces_existing_views_and_drops_helper_views(spark):
    spatial_sql(spark, GRID_JOIN_QUERIES[0], numbers=spark.range(1))
    assert (
        spatial_sql(spark, "FROM numbers SELECT *", numbers=spark.range(3)).count() == 3
    )
    assert not [
        view for view in spark.catalog.listTables() if view.name.startswith("_")
    ]


def test_crew_coverage(spark, data_dir):
    coverage_df = maps.spatial_sql_ad_hoc(spark, data_dir)
    assert_no_all_pairs_join(coverage_df)
    expected_sql = f"""
        SELECT point_tag, relation, count(*), min(x), max(y)
        FROM (SELECT 'in a zone' AS relation, point_id FROM ({maps_sql.ZONE_POINT_PAIRS})
              UNION ALL SELECT 'near a landmark', point_id FROM ({maps_sql.LANDMARK_POINT_PAIRS}))
        JOIN map_points USING (point_id) GROUP BY ALL"""
    result_df = wkt.with_geometry(coverage_df, "extent").select(
        "point_tag", "relation", "n_pairs", "geometry.xmin", "geometry.ymax"
    )
    assert_same_rows(result_df, collect_tuples(run_sql(expected_sql, data_dir)))
