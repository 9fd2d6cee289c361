"""Test the grid-based spatial operators against brute-force results on synthetic data."""

import math
import random
from collections import Counter
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, count_if, lit

from tallymap.functions import geometry
from tallymap.operators import graphs
from tallymap.operators.skew import SALT
from tallymap.operators.spatial import (
    clusters,
    density,
    discs,
    nearest,
    proximity,
    pyramid,
)
from tallymap.operators.spatial.containment import (
    PolygonIndex,
    contains_join,
    polygon_distance_join,
)
from tallymap.operators.spatial.pair_estimates import estimate_pair_counts
from tallymap.plans import maps, maps_sql
from tallymap.session import create_small_dataframe
from tallymap.sources import wkt
from tallymap.storage import materialize
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_no_all_pairs_join,
    assert_same_rows,
    get_executed_plan,
    run_sql,
    collect_tuples,
)

INVALID_POINTS = [(-1, None, 0.0), (-2, math.nan, 0.0), (-3, 0.0, -math.inf)]


def make_points_df(spark, coords, column_names="id, x, y"):
    id_col, x_col, y_col = column_names.split(", ")
    rows = [(i, float(point[0]), float(point[1])) for i, point in enumerate(coords)]
    return create_small_dataframe(
        spark, rows + INVALID_POINTS, f"{id_col} bigint, {x_col} double, {y_col} double"
    )


def generate_random_points(seed, n, width, step=0.25, centre=0):
    rng = random.Random(seed)
    max_steps = int(width / step / 2)
    return [
        tuple(centre + rng.randint(-max_steps, max_steps) * step for _ in "xy")
        for _ in range(n)
    ]


def generate_self_intersecting_polygons(seed):
    """Generate polygons with self-intersecting, overlapping rings, up to 90,000 units wide."""
    rng, polygons = random.Random(seed), []
    for width, n_vertices in [(4, 4)] * 20 + [
        (30, 40),
        (60, 9),
        (900, 30),
        (90_000, 5),
    ]:
        centre = rng.randint(-12, 12)
        rings = [
            generate_random_points(rng.random(), n_vertices, width, 1, centre)
            for _ in range(2)
        ]
        polygons.append([[*ring, ring[0]] for ring in rings])
    return polygons


def make_polygons_df(spark, polygons):
    def format_rings(rings):
        return ", ".join(
            "(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings
        )

    rows = [(i, f"POLYGON ({format_rings(rings)})") for i, rings in enumerate(polygons)]
    return wkt.polygons(create_small_dataframe(spark, rows, "zone int, wkt string"))


@pytest.fixture(scope="module")
def diagonal(spark):
    return make_points_df(spark, [(f"{i}.1", f"{i + 100}.1") for i in range(1, 1_001)])


@pytest.mark.parametrize("seed", range(4))
def test_polygon_index_matches_exact_ray_casting(spark, seed):
    polygons = generate_self_intersecting_polygons(seed)
    points = generate_random_points(seed, 900, 32, 0.5) + generate_random_points(
        9, 99, 9e4
    )
    index = PolygonIndex.build(make_polygons_df(spark, polygons))
    located_df = index.locate(make_points_df(spark, points))
    expected = [
        (zone, point_id, location == "boundary")
        for zone, rings in enumerate(polygons)
        for point_id, point in enumerate(points)
        if (location := brute_force.locate(rings, *point)) != "outside"
    ]
    assert len(index.grids) > 1
    assert {on_boundary for _, _, on_boundary in expected} == {False, True}
    assert_no_all_pairs_join(located_df)
    assert_same_rows(located_df.select("zone", "id", "on_boundary"), expected)


def test_contains_join_salts_duplicate_polygons(spark):
    square = [[(0, 0), (0, 3), (3, 3), (3, 0), (0, 0)]]
    points_df = make_points_df(spark, [(1, 1), (2, 2), (3, 3)])
    pairs_df = contains_join(make_polygons_df(spark, [square] * 4_000), points_df)
    assert SALT in get_executed_plan(pairs_df)
    assert_same_rows(pairs_df.select("zone", "id"), product(range(4_000), [0, 1]))


def test_st_contains_matches_exact_ray_casting(spark):
    polygons = generate_self_intersecting_polygons(5)
    probes_df = make_polygons_df(spark, polygons).selectExpr(
        "*", "explode(sequence(-30, 30)) AS step"
    )
    probes_df = probes_df.withColumn("spot", geometry.st_point("step / 2", "step / 2"))
    result_df = probes_df.select(
        "zone", "step", geometry.st_contains("geometry", "spot")
    )
    for zone, step, is_inside in collect_tuples(result_df):
        assert is_inside == (
            brute_force.locate(polygons[zone], step / 2, step / 2) == "inside"
        )


def test_contains_join_handles_polygon_with_many_vertices(spark):
    angles = np.linspace(0, 2 * np.pi, 30_000, endpoint=False)
    ring = list(zip(10.1 * np.cos(angles), 10.1 * np.sin(angles)))
    points = generate_random_points(1, 300, 24, 1)
    pairs_df = contains_join(
        make_polygons_df(spark, [[[*ring, ring[0]]]]), make_points_df(spark, points)
    )
    expected = [(i,) for i, point in enumerate(points) if math.hypot(*point) < 10.1]
    assert_same_rows(pairs_df.select("id"), expected)


def test_wkt_round_trip_preserves_double_precision(spark):
    coords = [
        (0.1 + 0.2, -1e-300),
        (1.7976931348623157e308, 1 / 3),
        (123456789.125, 5e-324),
    ]
    geometries_df = make_points_df(spark, coords).withColumn(
        "shape", geometry.st_point("x", "y")
    )
    wkt_df = geometries_df.select(geometry.st_as_text("shape").alias("wkt"))
    assert collect_tuples(wkt.points(wkt_df)) == coords


def test_st_distance_supports_point_to_any_geometry(spark):
    outer_ring = "(-9 -9, -9 9, 9 9, 9 -9, -9 -9)"
    distance_by_wkt = {
        "POINT (3 4)": 5.0,
        "POLYGON ((0 0, 1 0, 1 1, 0 0))": 0.0,
        "POLYGON ((3 4, 9 4, 9 4, 9 9, 3 4))": 5.0,
        f"POLYGON ({outer_ring})": 0.0,
        f"POLYGON ({outer_ring}, (-2 -3, -2 3, 5 3, 5 -3, -2 -3))": 2.0,
        "POINT (1e999 0)": None,
    }
    geometries_df = wkt.with_geometry(
        create_small_dataframe(
            spark, [[text] for text in distance_by_wkt], "wkt string"
        )
    )
    geometries_df = geometries_df.withColumn("origin", geometry.st_point("0", "0"))
    distance_cols = (
        geometry.st_distance(*pair) for pair in permutations(["geometry", "origin"])
    )
    assert collect_tuples(geometries_df.select(*distance_cols)) == [
        (dist, dist) for dist in distance_by_wkt.values()
    ]
    with pytest.raises(SparkRuntimeException, match="two polygons"):
        geometries_df.select(geometry.st_distance("geometry", "geometry")).collect()


@pytest.mark.parametrize("radius", [0, 0.75, 2, 40])
def test_polygon_distance_join_matches_cross_join(spark, radius):
    polygons_df = materialize(
        make_polygons_df(spark, generate_self_intersecting_polygons(7)), "polygons"
    )
    points_df = make_points_df(
        spark,
        generate_random_points(7, 500, 60, 0.5) + generate_random_points(9, 99, 9e4),
    )
    all_pairs_df = polygons_df.crossJoin(
        points_df.withColumn("spot", geometry.st_point("x", "y"))
    )
    expected = collect_tuples(
        all_pairs_df.select("zone", "id", geometry.st_distance("geometry", "spot"))
    )
    pairs_df = polygon_distance_join(polygons_df, points_df, radius).select(
        "zone", "id", "distance"
    )
    assert_no_all_pairs_join(pairs_df)
    assert_same_rows(
        pairs_df, [row for row in expected if row[2] is not None and row[2] < radius]
    )


def test_geometry_functions_accept_columns_and_strings(spark):
    square = "POLYGON ((0.0 0.0, 0.0 4.0, 3.0 4.0, 3.0 0.0, 0.0 0.0))"
    point = geometry.st_point(col("id") * 1.5, "id * 2")
    is_inside = geometry.st_contains(geometry.st_geom_from_wkt(lit(square)), point)
    distance = geometry.st_distance(point, geometry.st_point("0", "0"))
    df = spark.range(3)
    assert collect_tuples(df.select(is_inside, distance)) == [
        (False, 0.0),
        (True, 2.5),
        (False, 5.0),
    ]
    assert (
        df.agg(geometry.st_as_text(geometry.st_envelope_agg(point))).first()[0]
        == square
    )


def test_distance_join_finds_2998_pairs_on_1000_point_diagonal(diagonal):
    other_df = diagonal.toDF("other_id", *proximity.OTHER_XY)
    assert proximity.distance_join(diagonal, other_df, 2).count() == 2_998


def test_envelope_is_closed_clockwise_ring(diagonal):
    points_df = diagonal.select(geometry.st_point("x", "y").alias("shape"))
    ring = [
        (1.1, 101.1),
        (1.1, 1100.1),
        (1000.1, 1100.1),
        (1000.1, 101.1),
        (1.1, 101.1),
    ]
    assert points_df.agg(geometry.st_envelope_agg("shape")).first()[0].polygons == [
        [ring]
    ]
    assert (
        points_df.where("false").agg(geometry.st_envelope_agg("shape")).first()[0]
        is None
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_layer_envelopes(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    layers_df = maps.zone_layer_envelopes(spark, input_dir)
    assert_matches_sql(layers_df.drop("envelope_wkt"), maps_sql.LAYER_BOUNDS, input_dir)
    for _, _, x0, y0, x1, y1, envelope in wkt.with_geometry(
        layers_df, "envelope_wkt"
    ).collect():
        assert envelope.polygons == [
            [[(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]]
        ]


@pytest.mark.parametrize(
    ("radius", "step"), [(2, 0.25), (0.3, 0.1), (2.5, 0.5), (0, 1), (-1, 1)]
)
def test_distance_join_matches_brute_force(spark, radius, step):
    outliers = [(1e25, 0), (1e25, 1), (2e25, 0)]
    left, right = (
        generate_random_points(seed, 300, 40 * step, step) + outliers for seed in (1, 2)
    )
    right_df = make_points_df(spark, right, "other_id, other_x, other_y")
    pairs_df = proximity.distance_join(make_points_df(spark, left), right_df, radius)
    distances = brute_force.pairwise_distances(left, right)
    expected = [
        (a, b, float(distances[a, b]))
        for a, b in np.argwhere(distances < radius).tolist()
    ]
    assert_no_all_pairs_join(pairs_df)
    assert_same_rows(pairs_df.select("id", "other_id", "distance"), expected)


def test_distance_join_salts_duplicate_points_without_losing_pairs(spark):
    points_df = make_points_df(spark, [(0, 0)] * 3_000 + [(1, 1), (5, 5)])
    other_df = points_df.toDF("other_id", *proximity.OTHER_XY)
    pairs_df = proximity.distance_join(points_df, other_df, 2, spread_by=["id"])
    assert SALT in get_executed_plan(pairs_df)
    assert pairs_df.count() == 3_001**2 + 1


POINT_DISTRIBUTIONS = {
    "even": generate_random_points(1, 900, 70),
    "piled": generate_random_points(2, 300, 50) + [(0, 0)] * 300,
    "clumped": [
        *generate_random_points(3, 300, 60),
        *generate_random_points(4, 900, 0.01, 2**-20),
        *generate_random_points(5, 900, 5, 2**-9, 9),
    ],
    "strays": generate_random_points(6, 100, 30)
    + [(1e25, 0), (1e25, 1), (2e25, 0), (-3e9, 7e9)],
    "line": [(i * 1.75 + i // 100 * 0.25, 3) for i in range(700)],
    "single": [(1, 1)],
}


@pytest.mark.parametrize(
    ("name", "crowded"),
    [*((name, 10_000) for name in POINT_DISTRIBUTIONS), ("clumped", 50), ("piled", 2)],
)
def test_neighbour_counts(spark, monkeypatch, name, crowded):
    monkeypatch.setattr(density, "CROWDED_CELL", crowded)
    distances = brute_force.pairwise_distances(
        POINT_DISTRIBUTIONS[name], POINT_DISTRIBUTIONS[name]
    )
    np.fill_diagonal(distances, np.inf)
    expected = [
        (i, int((row < 2).sum()), float(row.min()) if row.min() < 2 else None)
        for i, row in enumerate(distances)
    ]
    assert_same_rows(
        density.count_neighbours(
            make_points_df(spark, POINT_DISTRIBUTIONS[name]), "id", 2
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "radius"), [*((name, 2) for name in POINT_DISTRIBUTIONS), ("even", 2.9)]
)
def test_clusters(spark, set_option, name, radius):
    # Tiny Arrow batches produce many partial clusters, which then have to be merged.
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    edges = np.argwhere(
        brute_force.pairwise_distances(
            POINT_DISTRIBUTIONS[name], POINT_DISTRIBUTIONS[name]
        )
        < radius
    ).tolist()
    labels = brute_force.connected_components(
        range(len(POINT_DISTRIBUTIONS[name])), edges
    )
    sizes = Counter(labels.values())
    expected = [
        (point_id, cluster_id, sizes[cluster_id])
        for point_id, cluster_id in labels.items()
    ]
    assert_same_rows(
        clusters.cluster_points(
            make_points_df(spark, POINT_DISTRIBUTIONS[name]), "id", radius
        ),
        expected,
    )


def test_clustering_finds_single_edge_between_dense_cells(spark):
    def make_dense_cluster(x, y):
        return [
            (x + dx, y + dy)
            for dx, dy in generate_random_points(x, 3_000, 0.01, 2**-20)
        ]

    connected = [
        *make_dense_cluster(0.1, 0.5),
        (0.9, 0.5),
        *make_dense_cluster(2.99, 0.5),
        (2.8, 0.5),
        (0.9, 2.49),
    ]
    separate = [*make_dense_cluster(5.5, 0.5), (5.5, 0.5), (5.5, 0.5)]
    result_df = clusters.cluster_points(
        make_points_df(spark, [*connected, *separate, (-1.95, 0.5)]), "id", 2
    )
    sizes = {
        0: len(connected),
        len(connected): len(separate),
        len(connected) + len(separate): 1,
    }
    assert_same_rows(
        result_df.groupBy("cluster_id", "cluster_size").count(),
        [(cluster_id, size, size) for cluster_id, size in sizes.items()],
    )


def test_connected_components_contracts_graph_too_large_for_one_task(spark):
    nodes = random.Random(1).sample(range(-(2**40), 2**40), 700)
    chain = nodes[:400]
    star = nodes[400:600]
    pairs = nodes[600:]
    edges = [*zip(chain, chain[1:]), *zip(pairs[::2], pairs[1::2])]
    edges += [(star[0], node) for node in star]
    result_df = graphs.connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint"), 100
    )
    assert_same_rows(result_df, brute_force.connected_components(nodes, edges).items())


@pytest.mark.parametrize(
    ("name", "max_broadcast"),
    [*((name, 10**5) for name in POINT_DISTRIBUTIONS), ("even", 0)],
)
def test_finds_nearest_site_at_any_distance(spark, monkeypatch, name, max_broadcast):
    monkeypatch.setattr(pyramid, "MAX_BROADCAST_ROWS", max_broadcast)
    points = (
        generate_random_points(7, 500, 120, 0.5)
        + generate_random_points(8, 30, 1e7)
        + generate_random_points(9, 30, 0.02, 2**-21)
    )
    sites_df = make_points_df(spark, POINT_DISTRIBUTIONS[name], "site, x, y")
    result_df = nearest.find_nearest_site(
        make_points_df(spark, points), "id", sites_df, "site"
    )
    distances = brute_force.pairwise_distances(points, POINT_DISTRIBUTIONS[name])
    assert_no_all_pairs_join(result_df)
    expected = [
        (i, int(row.argmin()), float(row.min())) for i, row in enumerate(distances)
    ]
    assert_same_rows(result_df, expected)


def test_nearest_site_is_null_when_there_are_no_sites(spark):
    sites_df = make_points_df(spark, [], "site, x, y")
    result_df = nearest.find_nearest_site(
        make_points_df(spark, [(1, 2)]), "id", sites_df, "site"
    )
    assert collect_tuples(result_df) == [(0, None, None)]


def test_pair_count_estimates_are_within_10_percent_on_skewed_data(spark):
    dense_cluster = generate_random_points(2, 300, 1, 2**-12)
    duplicates = [(5, 5)] * 99
    points_df = make_points_df(
        spark, generate_random_points(1, 40_000, 900) + dense_cluster + duplicates
    )
    pairs_df = proximity.distance_join(
        points_df, points_df.toDF("other_id", *proximity.OTHER_XY), 16
    )
    exact_counts = pairs_df.agg(
        *(count_if(col("distance") < radius) for radius in (1, 4, 16))
    ).first()
    estimates = collect_tuples(estimate_pair_counts(points_df, [1, 4, 16]))
    assert [row[:2] for row in estimates] == [(1, 40_399), (4, 40_399), (16, 40_399)]
    assert [row[2] for row in estimates] == pytest.approx(list(exact_counts), rel=0.1)
    assert estimates == collect_tuples(
        estimate_pair_counts(points_df.repartition(3), [16, 4, 1])
    )


@pytest.fixture(scope="module")
def sample_points(data_dir):
    return run_sql(
        f"SELECT point_id, x, y FROM {maps_sql.POINTS}", data_dir
    ).to_pandas()


def test_point_clusters_match_connected_components_on_sample_data(
    spark, data_dir, sample_points
):
    edges_sql = f"""SELECT a.point_id, b.point_id AS other
        FROM {maps_sql.POINTS} AS a JOIN {maps_sql.POINTS} AS b ON {maps_sql.WITHIN_RADIUS}"""
    labels = brute_force.connected_components(
        list(sample_points.point_id), collect_tuples(run_sql(edges_sql, data_dir))
    )
    sizes = Counter(labels.values())
    expected = [
        (point_id, cluster_id, sizes[cluster_id])
        for point_id, cluster_id in labels.items()
    ]
    assert_same_rows(maps.point_clusters(spark, data_dir), expected)


def test_crowd_extents_returns_size_and_bounding_box_per_cluster(spark, data_dir):
    points_pdf = run_sql(f"FROM {maps_sql.CROWD_POINTS}", data_dir).to_pandas()
    xy = points_pdf[["x", "y"]]
    ids = points_pdf.point_id.to_numpy()
    edges = ids[np.argwhere(np.triu(brute_force.pairwise_distances(xy, xy) < 2))]
    by_cluster = points_pdf.groupby(
        points_pdf.point_id.map(brute_force.connected_components(ids, edges.tolist()))
    )
    expected = [
        (cluster_id, len(pdf), pdf.x.min(), pdf.y.min(), pdf.x.max(), pdf.y.max())
        for cluster_id, pdf in by_cluster
    ]
    assert_same_rows(maps.crowd_extents(spark, data_dir), expected)


def test_pair_count_estimates_are_within_10_percent_on_sample_data(
    spark, data_dir, sample_points
):
    xy = sample_points[["x", "y"]].to_numpy()
    exact_counts = Counter()
    for chunk in np.array_split(xy, 50):
        distances = brute_force.pairwise_distances(chunk, xy)
        exact_counts.update(
            {radius: (distances < radius).sum() for radius in maps.ESTIMATED_RADII}
        )
    for radius, n_points, n_pairs in maps.approx_close_pair_counts(
        spark, data_dir
    ).collect():
        assert (n_points, n_pairs) == (
            len(xy),
            pytest.approx(exact_counts.pop(radius), rel=0.1),
        )
    assert not exact_counts


@pytest.mark.parametrize("radius", [2, 0.1, math.sqrt(2)])
@pytest.mark.parametrize("name", POINT_DISTRIBUTIONS)
def test_bounding_box_pruning_matches_brute_force(monkeypatch, name, radius):
    monkeypatch.setattr(discs, "_PAIRS_PER_STEP", 500)
    coords, counts = np.unique(
        np.array(POINT_DISTRIBUTIONS[name], float), axis=0, return_counts=True
    )
    sites = np.vstack([coords.T, counts])
    distances = brute_force.pairwise_distances(coords, coords)
    assert list(discs.count_within_radius(coords.T, sites, radius)) == list(
        (distances < radius) @ counts
    )
    np.fill_diagonal(distances, np.where(counts > 1, 0, np.inf))
    min_distances = np.where(distances < radius, distances, np.inf).min(axis=1)
    assert discs.nearest_distance_within_radius(
        coords.T, sites, radius
    ) == pytest.approx(min_distances, rel=1e-12)


def test_splitting_dense_cells_into_slabs_preserves_neighbour_counts(
    spark, monkeypatch
):
    monkeypatch.setattr(density, "_POSITIONS_PER_SLAB", 400)
    dense_points = generate_random_points(11, 2_500, 3, 2**-6)
    distances = brute_force.pairwise_distances(dense_points, dense_points)
    np.fill_diagonal(distances, np.inf)
    expected = [
        (i, int((row < 2).sum()), float(row.min())) for i, row in enumerate(distances)
    ]
    result_df = density.count_neighbours(make_points_df(spark, dense_points), "id", 2)
    assert "_site_slab" in get_executed_plan(result_df)
    assert_same_rows(result_df, expected)


def test_nearest_search_partition_count_scales_with_point_count(spark, monkeypatch):
    monkeypatch.setattr(pyramid, "_POINTS_PER_TASK", 10)
    sites_df = spark.range(400).selectExpr(
        "double(id % 20) AS other_x", "id / 20 AS other_y"
    )
    index = pyramid.PyramidIndex.build(sites_df, leaf_size=1)
    points_df = spark.range(700).selectExpr(
        "id", "id / 9 AS x", "-5D AS y", "double(NULL) AS _reach"
    )
    assert index.around_nearest(points_df, ["id"]).rdd.getNumPartitions() > 70
