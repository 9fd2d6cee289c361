"""Distributed ingestion of point and polygon shapefiles.

``files_df`` always has ``file_path`` and ``file_bytes`` columns; the format limits a file to 2 GB.
Files are first split into chunks of records. A shuffle then pairs each chunk of shapes with the
matching chunk of attribute rows, and distributes the chunks of a large file across tasks.
The ``.shx`` index is not needed because every record stores its own length.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    octet_length,
    regexp_extract,
    regexp_replace,
    substring,
    trim,
    try_validate_utf8,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymap.functions import planar, text
from tallymap.functions.columns import prevent_inlining
from tallymap.operators.skew import lookup_join
from tallymap.sources import shapefile_layout as layout
from tallymap.storage import qualified_path

RECORDS_PER_CHUNK = 2_048

_CHUNK_SCHEMA = pa.schema(
    {
        "base_path": pa.string(),
        "skipped": pa.int32(),
        "shapes": pa.binary(),
        "rows": pa.binary(),
    }
)
_FIELD_SCHEMA = pa.schema(
    {"name": pa.string(), "position": pa.int32(), "type": pa.string()}
)
_FILE_COUNTS_SCHEMA = (
    "base_path string, extension string, status string, n_entries bigint, n_void bigint"
)
_RECORD_SCHEMA = (
    "base_path string, record_no bigint, shape_type int, x double, y double, "
    f"rings array<{planar.RING_SCHEMA}>"
)


def read_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read shapefile components recursively, with paths relative to the parent of ``directory``.

    Each ``extension`` is scanned separately, so a step opens only the file types it needs.
    """
    path_expr = (
        f"substr(path, {qualified_path(spark, directory).rindex('/') + 2}) AS file_path"
    )
    scans = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=f"*.{extension}")
        .load(directory)
        .selectExpr(path_expr, "content AS file_bytes", f"'{extension}' AS extension")
        for extension in ("shp", "shx", "dbf", "cpg")
    )
    return reduce(DataFrame.union, scans)


def read_shapes(
    files_df: DataFrame,
    attributes: Mapping[str, str] | None = None,
    records_per_chunk: int = RECORDS_PER_CHUNK,
    charset: str = "UTF-8",
) -> DataFrame:
    """Return one row per complete, non-deleted record in every valid ``.shp`` file.

    The columns are ``file_path``, ``record_no`` (1-based), ``shape_type``, ``n_shells``,
    ``n_holes``, ``geometry`` and the attributes. The geometry is null for null shapes, corrupt
    records and shape types other than points and polygons. ``attributes`` maps the requested field
    names to Spark types; by default all fields are read with the types their files declare.
    Text is decoded with the encoding in the ``.cpg`` file, falling back to ``charset``.
    """
    attributes = infer_attribute_types(files_df) if attributes is None else attributes
    raw_names = {name: f"field_{i}" for i, name in enumerate(attributes)}
    code_page_expr = "make_valid_utf8(string(substr(file_bytes, 1, 64))) AS code_page"
    code_pages_df = _select_by_extension(files_df, "cpg").selectExpr(
        "base_path", code_page_expr
    )
    chunks_df = (
        _select_by_extension(files_df, "shp", "dbf")
        .mapInArrow(
            partial(_split_into_chunks, length=records_per_chunk),
            from_arrow_schema(_CHUNK_SCHEMA),
        )
        .groupBy("base_path", "skipped")
        .agg(F.max("shapes").alias("shapes"), F.max("rows").alias("rows"))
        .where("shapes IS NOT NULL")
    )
    row_bytes = octet_length("base_path") + 128
    records_df = lookup_join(
        chunks_df, code_pages_df, ["base_path"], "left", row_bytes=row_bytes
    ).mapInArrow(
        partial(
            _decode_chunks, raw_names=raw_names, charset=codecs.lookup(charset).name
        ),
        ", ".join(
            [_RECORD_SCHEMA, *(f"{raw_name} binary" for raw_name in raw_names.values())]
        ),
    )
    return _with_geometry(records_df).select(
        expr("base_path || '.shp' AS file_path"),
        col("record_no").cast("int"),
        "shape_type",
        "n_shells",
        expr("size(rings) - n_shells AS n_holes"),
        "geometry",
        *(
            _parse_attribute(raw_name, attributes[name]).alias(name)
            for name, raw_name in raw_names.items()
        ),
    )


def infer_attribute_types(files_df: DataFrame) -> dict[str, str]:
    """Map each field name declared in any ``.dbf`` file to its Spark type.

    If files disagree, a mix of bigint and double widens to double, and any other mix to string.
    """
    declared_fields = (
        _select_by_extension(files_df, "dbf")
        .select(substring("file_bytes", 1, layout.MAX_DBF_HEADER_BYTES).alias("header"))
        .mapInArrow(_read_declared_fields, from_arrow_schema(_FIELD_SCHEMA))
        .groupBy("name")
        .agg(F.min("position").alias("position"), collect_set("type").alias("types"))
        .orderBy("position", "name")
        .collect()
    )
    return {field.name: _common_type(field.types) for field in declared_fields}


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report each shapefile's available components, ``.shp`` status and record counts."""
    counts_df = _select_by_extension(files_df, "shp", "shx", "dbf").mapInArrow(
        _count_entries, _FILE_COUNTS_SCHEMA
    )
    return counts_df.groupBy("base_path").agg(
        expr("bool_or(extension = 'shx') AS has_shx"),
        expr("bool_or(extension = 'dbf') AS has_dbf"),
        expr(
            "coalesce(max(IF(extension = 'shp', status, NULL)), 'missing') AS shp_status"
        ),
        expr("sum(IF(extension = 'shp', n_entries, 0)) AS n_records"),
        expr("sum(IF(extension = 'shp', n_void, 0)) AS n_null_shapes"),
        expr("sum(IF(extension = 'dbf', n_entries, 0)) AS n_dbf_rows"),
        expr("sum(IF(extension = 'dbf', n_void, 0)) AS n_deleted"),
    )


def _select_by_extension(files_df: DataFrame, *extensions: str) -> DataFrame:
    if "extension" not in files_df.columns:
        files_df = files_df.withColumn(
            "extension", regexp_extract("file_path", r"\.(\w{3})\z", 1)
        )
    return files_df.where(col("extension").isin(*extensions)).selectExpr(
        "left(file_path, length(file_path) - 4) AS base_path", "extension", "file_bytes"
    )


def _with_geometry(records_df: DataFrame) -> DataFrame:
    areas_expr = f"transform(rings, _ring -> {planar.signed_area('_ring')})"
    polygon_expr = planar.let(
        "_nested",
        planar.assemble_polygons("rings", "areas"),
        planar.polygon_geometry(
            "IF(n_shells > 1, 'MULTIPOLYGON', 'POLYGON')", "_nested"
        ),
    )
    geometry_expr = f"IF(size(rings) > 0, {polygon_expr}, {planar.point('x', 'y')})"
    return (
        records_df.withColumn("areas", expr(areas_expr))
        .withColumn("n_shells", expr("size(filter(areas, _area -> _area < 0))"))
        .withColumn("geometry", prevent_inlining(expr(geometry_expr)))
    )


def _parse_attribute(raw_name: str, type_name: str) -> Column:
    """Parse a field's padded UTF-8 bytes as ``type_name``, returning null if blank or invalid."""
    value = trim(try_validate_utf8(col(raw_name).cast("string")))
    if type_name == "boolean":
        flag = upper(value)
        return when(flag.isin("T", "Y"), True).when(flag.isin("F", "N"), False)
    if type_name == "date":
        value = regexp_replace(value, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    return text.parse(value, type_name)


def _common_type(types: Sequence[str]) -> str:
    if len(types) == 1:
        return types[0]
    return "double" if set(types) == {"bigint", "double"} else "string"


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Yield rows lazily, so only one file in a batch is copied out of Arrow at a time."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield [value.as_py() for value in values]


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for base_path, extension, content in _iter_rows(batches):
        column, split_fn = (
            ("rows", layout.dbf_runs)
            if extension == "dbf"
            else ("shapes", layout.shp_runs)
        )
        for i, chunk in enumerate(split_fn(content, length)):
            row = {"base_path": base_path, "skipped": i * length, column: chunk}
            yield pa.RecordBatch.from_pylist([row], _CHUNK_SCHEMA)


def _decode_chunks(
    batches: Iterator[pa.RecordBatch], raw_names: Mapping[str, str], charset: str
) -> Iterator[pa.RecordBatch]:
    for base_path, record_offset, shp_chunk, dbf_chunk, code_page in _iter_rows(
        batches
    ):
        shapes, table = layout.read_shapes(shp_chunk), layout.read_attributes(dbf_chunk)
        n = len(shapes["shape_type"])
        not_deleted = np.ones(n, bool)
        not_deleted[: len(table.rows)] = ~table.deleted[:n]
        keys = {
            "base_path": pa.repeat(base_path, n),
            "record_no": record_offset + 1 + np.arange(n),
        }
        codec = layout.resolve_codec(code_page) or charset
        values = {
            raw_name: table.column(name, n, codec)
            for name, raw_name in raw_names.items()
        }
        yield pa.record_batch(keys | shapes | values).filter(not_deleted)


def _read_declared_fields(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (header,) in _iter_rows(batches):
        fields = enumerate(layout.read_attributes(header).fields.items())
        rows = [
            {"name": name, "position": i, "type": f.spark_type}
            for i, (name, f) in fields
        ]
        yield pa.RecordBatch.from_pylist(rows, _FIELD_SCHEMA)


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each file's complete entries and how many of them are null shapes or deleted rows."""

    def summarize_file(base_path: str, extension: str, content: bytes) -> dict:
        status = layout.shp_status(content)
        null_or_deleted = np.zeros(0, bool)
        if extension == "dbf":
            null_or_deleted = layout.read_attributes(content).deleted
        elif extension == "shp" and status != "invalid":
            offsets = layout.find_record_offsets(content, layout.SHP_HEADER_BYTES)
            null_or_deleted = (
                layout.read_shape_types(content, offsets) == layout.NULL_SHAPE
            )
        file_info = {"base_path": base_path, "extension": extension, "status": status}
        return file_info | {
            "n_entries": len(null_or_deleted),
            "n_void": int(null_or_deleted.sum()),
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [summarize_file(*row) for row in _iter_rows([batch])]
        )
