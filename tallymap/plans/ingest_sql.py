"""DuckDB reference queries for the text loaders in :mod:`tallymap.plans.ingest`."""

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_PASSENGER_FIELDS = {
    "passenger_id": "bigint",
    "survived": "int",
    "pclass": "int",
    "full_name": "varchar",
    "sex": "varchar",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "fare": "double",
    "embarked": "varchar",
    "remarks": "varchar",
}


def _split_fields_sql(table: str) -> str:
    return f"""(
    SELECT *, [CASE WHEN field[1] = '"'
                    THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\\1'), '""', '"')
                    ELSE field END
               FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)]
              AS fields
    FROM {table})"""


def _try_cast_sql(value: str, type_name: str) -> str:
    if type_name == "varchar":
        return f"nullif({value}, '')"
    pattern = {"double": _NUMBER_PATTERN, "date": r"\d{4}-\d\d-\d\d"}.get(
        type_name, _INTEGER_PATTERN
    )
    return f"IF(regexp_full_match({value}, '{pattern}'), try_cast({value} AS {type_name}), NULL)"


_TYPED_FIELDS = ", ".join(
    f"{_try_cast_sql(f'fields[{index}]', type_name)} AS {name}"
    for index, (name, type_name) in enumerate(_PASSENGER_FIELDS.items(), 1)
)
_HAS_PARSE_ERROR = " OR ".join(
    f"(fields[{index}] != '' AND {name} IS NULL)"
    for index, name in enumerate(_PASSENGER_FIELDS, 1)
)
_VALIDATED_LINES = f"""(
    SELECT *, len(fields)::int AS n_fields, {_TYPED_FIELDS},
           CASE WHEN n_fields < 11 THEN 'too_few_fields' WHEN n_fields > 11 THEN 'too_many_fields'
                WHEN {_HAS_PARSE_ERROR} THEN 'bad_number' END AS reason
    FROM {_split_fields_sql("passenger_lines")} WHERE line_no != 1 AND line_text != '')"""

LOADED_PASSENGERS = f"""
    SELECT {", ".join(_PASSENGER_FIELDS)} FROM {_VALIDATED_LINES} WHERE reason IS NULL
"""

REJECTED_LINES = f"""
    SELECT line_id, file_name, line_no, line_text, n_fields, reason
    FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL
"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({_try_cast_sql('cell', type_name)}) = n_values THEN '{type_name}'"
    for type_name in ("int", "bigint", "double", "date")
)

INFERRED_TYPES = f"""
    WITH lines AS {_split_fields_sql("passenger_lines")},
    headers AS (
        SELECT file_name, len(fields) AS width, unnest(fields) AS column_name,
               generate_subscripts(fields, 1)::int AS column_no
        FROM lines WHERE line_no = 1 AND line_text != ''),
    cells AS (
        SELECT headers.*, nullif(fields[column_no], '') AS cell
        FROM headers
        LEFT JOIN (SELECT *, len(fields) AS width FROM lines WHERE line_no > 1)
            USING (file_name, width))
    SELECT file_name, column_no, column_name, count(cell) AS n_values,
           CASE WHEN n_values = 0 THEN 'string' {_TYPE_INFERENCE_CASES} ELSE 'string' END
               AS inferred_type
    FROM cells GROUP BY file_name, column_no, column_name
"""

_COORDINATES = ", ".join(
    f"""IF(regexp_full_match(fields[{index}], ' *{_NUMBER_PATTERN} *'),
           try_cast(trim(fields[{index}]) AS decimal(24, 20)), NULL) AS {axis}"""
    for index, axis in enumerate("xy", 1)
)

LOADED_POINTS = f"""
    SELECT line_id, {_COORDINATES}, x IS NOT NULL AND y IS NOT NULL AS is_point
    FROM {_split_fields_sql("point_lines")}
"""


def valid_shapes_sql(table: str) -> str:
    """Build SQL selecting rows with valid ``wkt``, adding geometry type, rings and bounding box.

    Syntax is validated against ``skeleton``, a normalised form of the WKT with each vertex
    replaced by ``#`` and whitespace removed.
    """
    ring_pattern = r"\(#(,#){3,}\)"
    polygon_pattern = rf"\({ring_pattern}(,{ring_pattern})*\)"
    return rf"""(
    SELECT *, flatten(rings) AS vertices,
           list_min([v[1] FOR v IN flatten(rings)]) AS xmin,
           list_min([v[2] FOR v IN flatten(rings)]) AS ymin,
           list_max([v[1] FOR v IN flatten(rings)]) AS xmax,
           list_max([v[2] FOR v IN flatten(rings)]) AS ymax
    FROM (SELECT *, upper(regexp_extract(wkt, '[A-Za-z]+')) AS kind,
                 upper(regexp_replace(regexp_replace(wkt, '{_NUMBER_PATTERN}\s+{_NUMBER_PATTERN}', '#', 'g'),
                                      '\s', '', 'g')) AS skeleton,
                 [[regexp_extract_all(vertex, '{_NUMBER_PATTERN}')::double[] FOR vertex IN split(ring, ',')]
                  FOR ring IN regexp_extract_all(wkt, '\(([^()]*)\)', 1)] AS rings
          FROM {table} WHERE NOT contains(wkt, '#'))
    WHERE regexp_full_match(
              skeleton, 'POINT\(#\)|POLYGON{polygon_pattern}|MULTIPOLYGON\({polygon_pattern}(,{polygon_pattern})*\)')
      AND list_bool_and([ring[1] = ring[-1] FOR ring IN rings]))"""


GEOMETRY_STRUCTURE = " UNION ALL ".join(
    rf"""
    SELECT '{table}' AS source_table, {id_column} AS shape_id, coalesce(kind, 'INVALID') AS kind,
           len(regexp_extract_all(skeleton, '\(\(#'))::int AS n_polygons,
           len(regexp_extract_all(skeleton, ',\(#'))::int AS n_holes,
           len(vertices)::int AS n_vertices, xmin, ymin, xmax, ymax
    FROM {table} LEFT JOIN {valid_shapes_sql(table)} USING ({id_column})"""
    for table, id_column in (("map_zones", "zone_id"), ("landmarks", "landmark_id"))
)
