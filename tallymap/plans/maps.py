"""Spatial queries relating points to zones, landmarks and other points.

Zones and landmarks with invalid WKT, and points without finite coordinates, are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, substring_index

from tallymap.functions.columns import is_finite
from tallymap.functions.geometry import st_as_text, st_envelope_agg, st_point
from tallymap.jobs.maps import points_in_polygons, summarise_polygons
from tallymap.operators.skew import ensure_parallelism
from tallymap.operators.spatial import density, proximity
from tallymap.operators.spatial.clusters import cluster_points
from tallymap.operators.spatial.containment import (
    PolygonIndex,
    contains_join,
    polygon_distance_join,
)
from tallymap.operators.spatial.nearest import find_nearest_site
from tallymap.operators.spatial.pair_estimates import estimate_pair_counts
from tallymap.operators.spatial.sql import spatial_sql
from tallymap.sources import wkt
from tallymap.sources.tables import read_table
from tallymap.storage import materialize

RADIUS = 2.0
ESTIMATED_RADII = (1, 2, 4, 8, 16)

LANDMARKS_PER_ZONE = """
    SELECT z.zone_id, z.zone_name, count(*) AS n_landmarks,
           min(l.x) AS xmin, min(l.y) AS ymin, max(l.x) AS xmax, max(l.y) AS ymax
    FROM zone_shapes z JOIN landmark_shapes l ON ST_Contains(z.geometry, l.geometry)
    GROUP BY z.zone_id, z.zone_name
"""

CREW_COVERAGE = """
    WITH in_zones AS (
        SELECT p.point_tag, p.geometry
        FROM zone_shapes z, point_shapes p
        WHERE ST_Contains(z.geometry, p.geometry)
    ), at_landmarks AS (
        SELECT p.point_tag, p.geometry
        FROM landmark_shapes l JOIN point_shapes p ON ST_Distance(p.geometry, l.geometry) < 2
    )
    SELECT point_tag, relation, count(*) AS n_pairs, ST_AsText(ST_Envelope_Aggr(geometry)) AS extent
    FROM (SELECT 'in a zone' AS relation, * FROM in_zones
          UNION ALL SELECT 'near a landmark', * FROM at_landmarks)
    GROUP BY point_tag, relation
"""


def zone_point_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each zone to the points strictly inside it, including the zone's layer."""
    zones = _materialise_zones(spark, data_dir)
    points = _read_points(spark, data_dir)
    pairs = contains_join(zones, points, spread_by=["point_id"])
    return pairs.select("zone_id", "point_id", "layer")


def zone_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interior points, boundary points and distinct interior crew tags per zone.

    Zones with no points are included.
    """
    zones = _materialise_zones(spark, data_dir)
    matches = PolygonIndex.build(zones).locate(
        _read_points(spark, data_dir), spread_by=["point_id"]
    )
    return (
        matches.select("zone_id", "point_tag", "on_boundary")
        .unionByName(zones.select("zone_id"), allowMissingColumns=True)
        .groupBy("zone_id")
        .agg(
            expr("count_if(NOT on_boundary) AS n_inside"),
            expr("count_if(on_boundary) AS n_boundary"),
            expr("count(DISTINCT IF(on_boundary, NULL, point_tag)) AS n_tags"),
        )
    )


def zone_point_distances(
    spark: SparkSession, data_dir: str, radius: float = RADIUS
) -> DataFrame:
    """Return the distance from each zone to every point inside it or closer than ``radius``."""
    zones = _materialise_zones(spark, data_dir)
    points = _read_points(spark, data_dir)
    pairs = polygon_distance_join(zones, points, radius, spread_by=["point_id"])
    return pairs.select("zone_id", "point_id", "distance")


def points_outside_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points not contained in any zone, flagging those on a zone boundary."""
    points = _read_points(spark, data_dir).select("point_id", "x", "y")
    index = PolygonIndex.build(_materialise_zones(spark, data_dir))
    matches = index.locate(points, spread_by=["point_id"])
    # min(on_boundary) is false if any zone contains the point, and null if none intersects it.
    return (
        matches.select(*points.columns, "on_boundary")
        .unionByName(points, allowMissingColumns=True)
        .groupBy("point_id")
        .agg(*(F.min(name).alias(name) for name in ("x", "y", "on_boundary")))
        .filter("on_boundary IS NOT FALSE")
        .fillna({"on_boundary": False})
    )


def shapefile_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-polygon join between the ``polygons`` and ``points`` shapefile folders."""
    return points_in_polygons(spark, *_read_shapefile_folders(spark, data_dir)).tables[
        "pairs"
    ]


def shapefile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shapefile polygon's name and the aggregated attributes of the points in it."""
    return summarise_polygons(spark, *_read_shapefile_folders(spark, data_dir)).tables[
        "polygons"
    ]


def zone_layer_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone count and bounding box of each map layer."""
    return (
        _read_zones(spark, data_dir)
        .groupBy("layer")
        .agg(count("*").alias("n_zones"), st_envelope_agg("geometry").alias("box"))
        .withColumn("envelope_wkt", st_as_text("box"))
        .select(
            "layer",
            "n_zones",
            "box.xmin",
            "box.ymin",
            "box.xmax",
            "box.ymax",
            "envelope_wkt",
        )
    )


def landmark_point_pairs(
    spark: SparkSession, data_dir: str, radius: float = RADIUS
) -> DataFrame:
    """Join each landmark to the points strictly closer than ``radius``."""
    points = _read_points(spark, data_dir)
    landmarks = _read_landmarks(spark, data_dir)
    landmark_coords = landmarks.selectExpr(
        "landmark_id", "x AS other_x", "y AS other_y"
    )
    pairs = proximity.distance_join(
        points, landmark_coords, radius, spread_by=["point_id"]
    )
    return pairs.select("landmark_id", "point_id", "distance")


def point_neighbour_counts(
    spark: SparkSession, data_dir: str, radius: float = RADIUS
) -> DataFrame:
    """Return each point's neighbour count and nearest-neighbour distance within ``radius``."""
    return density.count_neighbours(_read_points(spark, data_dir), "point_id", radius)


def close_pair_count(
    spark: SparkSession, data_dir: str, radius: float = RADIUS
) -> DataFrame:
    """Return one row with the exact distance self-join size, counting self-pairs and both orders."""
    return point_neighbour_counts(spark, data_dir, radius).selectExpr(
        "count(*) AS n_points", "coalesce(sum(n_neighbours + 1), 0) AS n_pairs"
    )


def nearest_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest landmark to each point, with no distance limit."""
    points = _read_points(spark, data_dir)
    landmarks = _read_landmarks(spark, data_dir)
    return find_nearest_site(points, "point_id", landmarks, "landmark_id")


def point_clusters(
    spark: SparkSession, data_dir: str, radius: float = RADIUS
) -> DataFrame:
    """Cluster points into connected components, linking pairs closer than ``radius``."""
    return cluster_points(_read_points(spark, data_dir), "point_id", radius)


def crowd_densities(
    spark: SparkSession, data_dir: str, radius: float = RADIUS
) -> DataFrame:
    """Return each crowd point's neighbour count and nearest-neighbour distance within ``radius``."""
    return density.count_neighbours(
        read_table(spark, data_dir, "crowd_points"), "point_id", radius
    )


def crowd_extents(
    spark: SparkSession, data_dir: str, radius: float = RADIUS
) -> DataFrame:
    """Return the size and bounding box of each crowd.

    A crowd is a connected component formed by linking points closer than ``radius``.
    """
    points = read_table(spark, data_dir, "crowd_points")
    bounds = (
        expr(f"{agg}({axis}) AS {axis}{agg}") for agg in ("min", "max") for axis in "xy"
    )
    return (
        cluster_points(points, "point_id", radius)
        .join(points, "point_id")
        .groupBy(col("cluster_id").alias("crowd_id"))
        .agg(count("*").alias("n_points"), *bounds)
    )


def approx_close_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distance self-join size at each of ``ESTIMATED_RADII`` without running it."""
    estimates = estimate_pair_counts(_read_points(spark, data_dir), ESTIMATED_RADII)
    return estimates.withColumn("radius", col("radius").cast("int"))


def spatial_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and extent of the landmarks in each zone using SQL over named views."""
    return spatial_sql(spark, LANDMARKS_PER_ZONE, **_build_shape_views(spark, data_dir))


def spatial_sql_ad_hoc(
    spark: SparkSession, data_dir: str, statement: str = CREW_COVERAGE
) -> DataFrame:
    """Run a spatial SQL statement. The default reports zone and landmark coverage per crew.

    The views ``zone_shapes``, ``landmark_shapes`` and ``point_shapes`` have a ``geometry``
    column. ``zone_texts`` and ``landmark_texts`` are the raw tables, with their ``wkt`` column.
    """
    return spatial_sql(
        spark,
        statement,
        **_build_shape_views(spark, data_dir),
        point_shapes=_read_points(spark, data_dir).withColumn(
            "geometry", st_point("x", "y")
        ),
        zone_texts=read_table(spark, data_dir, "map_zones"),
        landmark_texts=read_table(spark, data_dir, "landmarks"),
    )


def _read_shapefile_folders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    files = read_table(spark, data_dir, "shape_files")
    folder = substring_index("file_path", "/", 1)
    return files.filter(folder == "polygons"), files.filter(folder == "points")


def _build_shape_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    landmarks = _read_landmarks(spark, data_dir).withColumn(
        "geometry", st_point("x", "y")
    )
    return {
        "zone_shapes": _materialise_zones(spark, data_dir),
        "landmark_shapes": landmarks,
    }


def _read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return wkt.polygons(
        ensure_parallelism(read_table(spark, data_dir, "map_zones"), "zone_id")
    )


def _materialise_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the zones so that queries reading them several times parse the WKT only once."""
    return materialize(_read_zones(spark, data_dir), "zones")


def _read_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return wkt.points(read_table(spark, data_dir, "landmarks"))


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_points").filter(is_finite("x", "y"))
