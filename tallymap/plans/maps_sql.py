"""Brute-force DuckDB reference queries for :mod:`tallymap.plans.maps`, with no grid index."""

from tallymap.plans.ingest_sql import valid_shapes_sql

POINTS = "(FROM map_points WHERE isfinite(x) AND isfinite(y))"
CROWD_POINTS = "(FROM crowd_points WHERE isfinite(x) AND isfinite(y))"

_ZONES = f"(FROM {valid_shapes_sql('map_zones')} WHERE kind != 'POINT')"
_LANDMARKS = f"""(
    SELECT landmark_id, xmin AS x, ymin AS y FROM {valid_shapes_sql("landmarks")}
    WHERE kind = 'POINT')"""
_EDGES = f"""(
    SELECT zone_id, ymin, ymax, ring[i][1] AS x1, ring[i][2] AS y1,
           ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
    FROM (SELECT *, unnest(range(1, len(ring))) AS i
          FROM (SELECT zone_id, ymin, ymax, unnest(rings) AS ring FROM {_ZONES})))"""

DISTANCE = "sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"
WITHIN_RADIUS = f"b.x BETWEEN a.x - 2 AND a.x + 2 AND {DISTANCE} < 2"


def point_in_zone_sql(points: str) -> str:
    """Build SQL that adds ``zone_id``, ``on_boundary`` and ``inside`` by upward ray casting."""
    return f"""(
    WITH edges AS {_EDGES},
    sides AS (
        SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
        FROM edges JOIN (SELECT DISTINCT x, y FROM {points})
          ON x BETWEEN least(x1, x2) AND greatest(x1, x2) AND y BETWEEN ymin AND ymax),
    locations AS (
        SELECT zone_id, x, y,
               bool_or(side = 0 AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_boundary,
               NOT on_boundary
                   AND count(*) FILTER ((x1 > x) != (x2 > x) AND (side < 0) = (x2 > x1)) % 2 = 1
                   AS inside
        FROM sides GROUP BY zone_id, x, y)
    FROM {points} JOIN locations USING (x, y))"""


def neighbour_counts_sql(points: str) -> str:
    """Build SQL for each point's count of neighbours closer than 2 and distance to the nearest."""
    return f"""
    SELECT a.point_id, count(*) - 1 AS n_neighbours,
           min({DISTANCE}) FILTER (a.point_id != b.point_id) AS min_distance
    FROM {points} AS a JOIN {points} AS b ON {WITHIN_RADIUS} GROUP BY a.point_id"""


_POINT_ZONE_RELATIONS = point_in_zone_sql(POINTS)

ZONE_POINT_PAIRS = f"""
    SELECT zone_id, point_id, layer FROM {_POINT_ZONE_RELATIONS} JOIN map_zones USING (zone_id) WHERE inside
"""

ZONE_POINT_COUNTS = f"""
    SELECT zone_id, count(*) FILTER (inside) AS n_inside,
           count(*) FILTER (on_boundary) AS n_boundary,
           count(DISTINCT point_tag) FILTER (inside) AS n_tags
    FROM {_ZONES} LEFT JOIN {_POINT_ZONE_RELATIONS} USING (zone_id) GROUP BY zone_id
"""

ZONE_POINT_DISTANCES = f"""
    WITH feet AS (
        SELECT *, x2 - x1 AS dx, y2 - y1 AS dy, (x - x1) * dx + (y - y1) * dy AS along
        FROM {_EDGES} JOIN {POINTS}
          ON x BETWEEN least(x1, x2) - 2 AND greatest(x1, x2) + 2
         AND y BETWEEN least(y1, y2) - 2 AND greatest(y1, y2) + 2),
    gaps AS (
        SELECT zone_id, point_id, least(
            sqrt((x - x1) * (x - x1) + (y - y1) * (y - y1)),
            CASE WHEN along > 0 AND along < dx * dx + dy * dy
                 THEN abs((x - x1) * dy - (y - y1) * dx) / sqrt(dx * dx + dy * dy) END) AS gap
        FROM feet
        UNION ALL SELECT zone_id, point_id, 0 FROM {_POINT_ZONE_RELATIONS} WHERE inside)
    SELECT zone_id, point_id, min(gap) AS distance FROM gaps WHERE gap < 2 GROUP BY ALL
"""

POINTS_OUTSIDE_ZONES = f"""
    WITH located AS {_POINT_ZONE_RELATIONS}
    SELECT point_id, x, y,
           point_id IN (SELECT point_id FROM located WHERE on_boundary) AS on_boundary
    FROM {POINTS} WHERE point_id NOT IN (SELECT point_id FROM located WHERE inside)
"""

LAYER_BOUNDS = f"""
    SELECT layer, count(*) AS n_zones,
           min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
    FROM {_ZONES} GROUP BY layer
"""

LANDMARKS_PER_ZONE = f"""
    SELECT zone_id, zone_name, count(*) AS n_landmarks,
           min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
    FROM {point_in_zone_sql(_LANDMARKS)} JOIN map_zones USING (zone_id) WHERE inside GROUP BY ALL
"""

LANDMARK_POINT_PAIRS = f"""
    SELECT landmark_id, point_id, {DISTANCE} AS distance
    FROM {_LANDMARKS} AS a JOIN {POINTS} AS b ON {WITHIN_RADIUS}
"""

NEIGHBOUR_COUNTS = neighbour_counts_sql(POINTS)
CROWD_DENSITIES = neighbour_counts_sql(CROWD_POINTS)

CLOSE_PAIR_COUNT = f"""
    SELECT count(DISTINCT a.point_id) AS n_points, count(*) AS n_pairs
    FROM {POINTS} AS a JOIN {POINTS} AS b ON {WITHIN_RADIUS}
"""

NEAREST_LANDMARKS = f"""
    SELECT point_id, best.landmark_id, best.distance
    FROM (SELECT point_id, min({{'distance': {DISTANCE}, 'landmark_id': landmark_id}}) AS best
          FROM {POINTS} AS a LEFT JOIN {_LANDMARKS} AS b ON true GROUP BY point_id)
"""
