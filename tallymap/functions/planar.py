"""Spark SQL expression builders for planar geometry.

Every function takes and returns SQL strings, so the column functions, SQL functions and joins
share one definition. A geometry is a plain struct of type ``GEOMETRY_SCHEMA``. Its ``polygons``
field is nested by polygon, ring and vertex, with each polygon's shell first. A point has no
polygons and stores its coordinates in the bounding box fields.

Arithmetic uses doubles, which is exact for coordinates on a binary grid, such as integers.
Otherwise a point within rounding error of a slanted edge may be classified on either side of it.
"""

from __future__ import annotations

from tallymap.functions.text import NUMBER_PATTERN

RING_SCHEMA = "array<struct<x: double, y: double>>"
GEOMETRY_SCHEMA = (
    f"struct<kind: string, polygons: array<array<{RING_SCHEMA}>>, "
    "xmin: double, ymin: double, xmax: double, ymax: double>"
)

# Location of a point relative to a polygon. Crossing a ring flips the sign.
INSIDE, ON_BOUNDARY, OUTSIDE = 1, 0, -1


def _parenthesised_list_pattern(item_pattern: str) -> str:
    # Possessive quantifiers stop the JVM regex engine from recursing once per vertex.
    return rf"\s*+\({item_pattern}(?:,{item_pattern})*+\)\s*+"


_VERTEX_PATTERN = rf"\s*+({NUMBER_PATTERN})\s++({NUMBER_PATTERN})\s*+"
_POLYGON_PATTERN = _parenthesised_list_pattern(
    _parenthesised_list_pattern(_VERTEX_PATTERN)
)
_MULTIPOLYGON_PATTERN = _parenthesised_list_pattern(_POLYGON_PATTERN)
POINT_WKT_PATTERN = rf"(?i)\A\s*+POINT\s*+\({_VERTEX_PATTERN}\)\s*+\z"
POLYGON_WKT_PATTERN = (
    rf"(?i)\A\s*+(?:POLYGON{_POLYGON_PATTERN}|MULTIPOLYGON{_MULTIPOLYGON_PATTERN})\z"
)


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def point(x: str, y: str) -> str:
    """Build a point; null unless both coordinates are finite."""
    x, y = f"double({x})", f"double({y})"
    return _build_geometry("'POINT'", "NULL", x, y, x, y)


def polygon_geometry(kind: str, polygons: str) -> str:
    """Build a POLYGON or MULTIPOLYGON with its bounding box; null unless the bounds are finite."""
    bounds = (
        f"array_{agg}(_vertices.{axis})" for agg in ("min", "max") for axis in "xy"
    )
    return let(
        "_vertices",
        f"flatten(flatten({polygons}))",
        _build_geometry(kind, polygons, *bounds),
    )


def rectangle(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Build a rectangle as a closed five-vertex polygon, clockwise from the lower left corner."""
    corners = [(xmin, ymin), (xmin, ymax), (xmax, ymax), (xmax, ymin), (xmin, ymin)]
    ring = ", ".join(f"named_struct('x', {x}, 'y', {y})" for x, y in corners)
    return _build_geometry(
        "'POLYGON'", f"array(array(array({ring})))", xmin, ymin, xmax, ymax
    )


def envelope_aggregate(geometry: str) -> str:
    """Aggregate a group's geometries into their bounding box; null if there are none."""
    bounds = (
        f"{agg}(({geometry}).{axis}{agg})" for agg in ("min", "max") for axis in "xy"
    )
    return rectangle(*bounds)


def parse_point_coordinate(text: str, position: int) -> str:
    """Extract x (``position`` 1) or y (``position`` 2) from a WKT POINT; null for other text."""
    return f"double(nullif(regexp_extract({text}, r'{POINT_WKT_PATTERN}', {position}), ''))"


def from_wkt(text: str) -> str:
    """Parse a 2D POINT, POLYGON or MULTIPOLYGON from WKT; null if it is invalid or unsupported.

    Every ring must be closed and have at least four vertices.
    """
    x, y = (
        f"regexp_extract_all(_ring, r'([^\\s(),]++)\\s++([^\\s(),]++)', {group})"
        for group in (1, 2)
    )
    rings = rf"transform(split(_polygon, r'\)\s*,'), _ring -> CAST(arrays_zip({x}, {y}) AS {RING_SCHEMA}))"
    polygons = rf"transform(split({text}, r'\)\s*\)\s*,'), _polygon -> {rings})"
    is_closed = """forall(flatten(_polygons), _ring -> size(_ring) >= 4
        AND _ring[0].x = element_at(_ring, -1).x AND _ring[0].y = element_at(_ring, -1).y)"""
    kind = f"upper(regexp_extract({text}, '[A-Za-z]+', 0))"
    polygon_sql = let(
        "_polygons",
        polygons,
        f"IF({is_closed}, {polygon_geometry(kind, '_polygons')}, NULL)",
    )
    coords = (
        f"array({parse_point_coordinate(text, 1)}, {parse_point_coordinate(text, 2)})"
    )
    point_sql = let("_xy", coords, point("_xy[0]", "_xy[1]"))
    return f"IF({text} RLIKE r'{POLYGON_WKT_PATTERN}', {polygon_sql}, {point_sql})"


def to_wkt(geometry: str) -> str:
    """Format a geometry as WKT whose coordinates round-trip to exactly the same doubles."""

    def format_list(items: str, item_var: str, item_sql: str) -> str:
        return f"'(' || array_join(transform({items}, {item_var} -> {item_sql}), ', ') || ')'"

    def format_polygon(rings: str) -> str:
        return format_list(
            rings, "_ring", format_list("_ring", "_v", "_v.x || ' ' || _v.y")
        )

    polygons = f"{geometry}.polygons"
    return f"""{geometry}.kind || ' ' || CASE {geometry}.kind
        WHEN 'POINT' THEN '(' || {geometry}.xmin || ' ' || {geometry}.ymin || ')'
        WHEN 'POLYGON' THEN {format_polygon(f"{polygons}[0]")}
        ELSE {format_list(polygons, "_polygon", format_polygon("_polygon"))} END"""


def coordinate(geometry: str, axis: str) -> str:
    """Return the ``x`` or ``y`` coordinate of a point; null for any other geometry."""
    return f"IF(({geometry}).kind = 'POINT', ({geometry}).{axis}min, NULL)"


def length(dx: str, dy: str) -> str:
    """Compute the Euclidean length of the vector ``(dx, dy)``."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def distance_to_bbox(bbox: str, x: str, y: str) -> str:
    """Compute the minimum distance from a point to a bounding box."""
    dx = f"greatest({bbox}.xmin - {x}, {x} - {bbox}.xmax, 0)"
    return length(dx, f"greatest({bbox}.ymin - {y}, {y} - {bbox}.ymax, 0)")


def distance(first: str, second: str) -> str:
    """Compute the point-to-point or point-to-polygon distance; 0 for a point inside the polygon.

    The expression raises an error if both geometries are polygons.
    """

    def distance_to_polygon(polygon_sql: str, point_sql: str) -> str:
        x = f"({point_sql}).xmin"
        y = f"({point_sql}).ymin"
        is_outside = f"{locate_point('_outline', x, y)} = {OUTSIDE}"
        distance_sql = f"IF({is_outside}, {distance_to_edges('_outline', x, y)}, 0D)"
        return let(
            "_outline", edges(f"flatten(({polygon_sql}).polygons)"), distance_sql
        )

    point_distance = length(
        *(f"({first}).{axis}min - ({second}).{axis}min" for axis in "xy")
    )
    return f"""CASE WHEN isnull(({first}).kind) OR isnull(({second}).kind) THEN NULL
        WHEN ({first}).kind = 'POINT' AND ({second}).kind = 'POINT' THEN {point_distance}
        WHEN ({first}).kind = 'POINT' THEN {distance_to_polygon(second, first)}
        WHEN ({second}).kind = 'POINT' THEN {distance_to_polygon(first, second)}
        ELSE raise_error('The distance between two polygons is not supported') END"""


def distance_to_edges(ring_edges: str, x: str, y: str) -> str:
    """Compute the minimum distance from a point to any of the edges; null if there are none."""
    (ax, ay), (bx, by) = (
        (f"({x} - _e.x{end})", f"({y} - _e.y{end})") for end in (1, 2)
    )
    dx, dy = "(_e.x2 - _e.x1)", "(_e.y2 - _e.y1)"
    return f"""array_min(transform({ring_edges}, _e -> CASE
        WHEN {ax} * {dx} + {ay} * {dy} <= 0 THEN {length(ax, ay)}
        WHEN {bx} * {dx} + {by} * {dy} >= 0 THEN {length(bx, by)}
        ELSE try_divide(abs({ax} * {dy} - {ay} * {dx}), {length(dx, dy)}) END))"""


def contains(area: str, position: str) -> str:
    """Check if point ``position`` is strictly inside polygon ``area``; null for other types."""
    x = coordinate(position, "x")
    y = coordinate(position, "y")
    return f"""IF({area}.kind != 'POINT' AND {position}.kind = 'POINT',
        {x} > {area}.xmin AND {x} < {area}.xmax AND {y} > {area}.ymin AND {y} < {area}.ymax
        AND {locate_point(edges(f"flatten({area}.polygons)"), x, y)} = {INSIDE}, NULL)"""


def edges(rings: str) -> str:
    """Extract the edges ``(x1, y1, x2, y2)`` of an array of rings, oriented so ``y1 <= y2``."""

    def build_edge(low: str, high: str) -> str:
        return f"named_struct('x1', {low}.x, 'y1', {low}.y, 'x2', {high}.x, 'y2', {high}.y)"

    upward_edge = f"IF(_from.y <= _to.y, {build_edge('_from', '_to')}, {build_edge('_to', '_from')})"
    return (
        f"flatten(transform({rings}, _loop -> {_map_ring_edges('_loop', upward_edge)}))"
    )


def locate_point(
    ring_edges: str, x: str, y: str, initial_location: str = str(OUTSIDE)
) -> str:
    """Classify a point as ``INSIDE``, ``ON_BOUNDARY`` or ``OUTSIDE`` using the even-odd rule.

    A ray is cast to the right. ``initial_location`` is its location past the last given edge.
    """
    side = f"signum((_e.x2 - _e.x1) * ({y} - _e.y1) - (_e.y2 - _e.y1) * ({x} - _e.x1))"
    in_x_range = f"{x} >= least(_e.x1, _e.x2) AND {x} <= greatest(_e.x1, _e.x2)"
    # ``side`` is 1 if the point is left of the edge, 0 if collinear, and -1 if right of it.
    return f"""aggregate({ring_edges}, {initial_location}, (_at, _e) -> CASE
        WHEN {y} < _e.y1 OR {y} > _e.y2 THEN _at
        WHEN {y} < _e.y2 THEN -_at * int({side})
        WHEN {in_x_range} AND {side} = 0 THEN {ON_BOUNDARY}
        ELSE _at END)"""


def signed_area(ring: str) -> str:
    """Compute the signed area of a ring, which is negative if the ring is clockwise."""
    # Measure y from the first vertex to preserve precision for small rings far from the origin.
    shoelace_term = (
        f"(_from.x - _to.x) * ((_from.y - {ring}[0].y) + (_to.y - {ring}[0].y))"
    )
    return f"aggregate({_map_ring_edges(ring, shoelace_term)}, 0D, (_sum, _part) -> _sum + _part) / 2"


def assemble_polygons(rings: str, areas: str) -> str:
    """Group clockwise shells and anticlockwise holes into polygons, given their signed areas.

    Shell order is preserved, and each hole is assigned to the smallest enclosing shell. Holes with
    no enclosing shell are assigned to the first polygon so that no ring is dropped.
    """
    indices = f"sequence(0, size({rings}) - 1)"
    # The hole's first vertex that is not on the shell boundary determines containment.
    vertex_location = locate_point(edges(f"array({rings}[_shell])"), "_v.x", "_v.y")
    encloses_hole = f"""-{areas}[_shell] >= {areas}[_hole] AND {OUTSIDE} != aggregate(
        {rings}[_hole], {ON_BOUNDARY}, (_seen, _v) -> IF(_seen = {ON_BOUNDARY}, {vertex_location}, _seen))"""
    smallest_shell = f"""array_min(transform(
        filter(_shells, _shell -> size(_shells) = 1 OR {encloses_hole}),
        _shell -> named_struct('area', -{areas}[_shell], 'shell', _shell))).shell"""
    parent_shells = f"""transform({indices},
        _hole -> IF({areas}[_hole] < 0, NULL, coalesce({smallest_shell}, _shells[0])))"""
    polygons = f"""transform(_shells, _shell ->
        array({rings}[_shell]) || filter({rings}, (_other, _no) -> _owners[_no] = _shell))"""
    return let(
        "_shells",
        f"filter({indices}, _no -> {areas}[_no] < 0)",
        f"IF(size(_shells) = 0, array({rings}), {let('_owners', parent_shells, polygons)})",
    )


def _map_ring_edges(ring: str, edge_sql: str) -> str:
    """Evaluate ``edge_sql`` for each edge ``(_from, _to)`` of a ring, including the closing edge."""
    next_vertices = f"slice({ring}, 2, size({ring})) || slice({ring}, 1, 1)"
    return f"zip_with({ring}, {next_vertices}, (_from, _to) -> {edge_sql})"


def _build_geometry(
    kind: str, polygons: str, xmin: str, ymin: str, xmax: str, ymax: str
) -> str:
    bounds = dict.fromkeys([xmin, ymin, xmax, ymax])
    is_finite = " AND ".join(f"abs({bound}) < double('inf')" for bound in bounds)
    fields = f"""'kind', {kind}, 'polygons', {polygons},
        'xmin', {xmin}, 'ymin', {ymin}, 'xmax', {xmax}, 'ymax', {ymax}"""
    return f"IF({is_finite}, CAST(named_struct({fields}) AS {GEOMETRY_SCHEMA}), NULL)"
