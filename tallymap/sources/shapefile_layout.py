"""Binary layout of ``.shp`` and ``.dbf`` files, limited to what points and polygons need.

These helpers run inside tasks and never raise on corrupt files: truncated or unreadable data is
skipped. They only slice bytes; building geometries and casting attributes is left to Spark.
"""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHP_HEADER_BYTES = 100
SHP_FILE_CODE = 9994
MAX_DBF_HEADER_BYTES = 2**16

# Shape type codes. The Z (height) and M (measure) variants are read as 2D.
NULL_SHAPE = 0
POINT_SHAPE_TYPES = (1, 11, 21)
POLYGON_SHAPE_TYPES = (5, 15, 25)

# Byte offsets within a .shp record, relative to the start of the record header.
_SHAPE_TYPE_OFFSET = 8
_COORDINATES_OFFSET = 12
_POINT_END_OFFSET = 28
_RING_COUNT_OFFSET = 44
_RING_STARTS_OFFSET = 52

_VERTEX_BYTES = 16

_DBF_BLOCK_BYTES = 32
_DBF_HEADER_TERMINATOR = 0x0D
_DBF_DELETED_FLAG = ord("*")
_SPARK_TYPES = {"N": "double", "F": "double", "D": "date", "L": "boolean"}


class DbfField(NamedTuple):
    """Descriptor for one field of a ``.dbf`` row."""

    type_code: str
    offset: int
    width: int
    decimals: int

    @property
    def spark_type(self) -> str:
        """The Spark type of this field. Unknown type codes map to string."""
        if self.type_code == "N" and not self.decimals:
            return "bigint"
        return _SPARK_TYPES.get(self.type_code, "string")


class DbfTable(NamedTuple):
    """A parsed ``.dbf`` file: its header, fields by name, and complete rows as a byte matrix."""

    header: bytes
    fields: dict[str, DbfField]
    rows: np.ndarray

    @property
    def deleted(self) -> np.ndarray:
        """Boolean mask of the rows marked as deleted."""
        return self.rows[:, 0] == _DBF_DELETED_FLAG

    def column(self, name: str, length: int, codec: str) -> pa.Array:
        """Return ``length`` values of a field as UTF-8, null where the field or row is missing."""
        field = self.fields.get(name)
        if field is None or not field.width:
            return pa.nulls(length, pa.binary())
        cells = np.ascontiguousarray(
            self.rows[:length, field.offset : field.offset + field.width]
        )
        values = pa.array(cells.view(f"S{field.width}").ravel(), pa.binary())
        if codec != "utf-8":
            values = pa.array(
                [_decode_to_utf8(cell, codec) for cell in values.to_pylist()],
                pa.binary(),
            )
        return pa.concat_arrays([values, pa.nulls(length - len(values), pa.binary())])


def resolve_codec(code_page: str | None) -> str | None:
    """Return the codec for a ``.cpg`` value (e.g. UTF-8, ANSI 1251, 88591), or None if unknown."""
    name = (code_page or "").lstrip("\N{BYTE ORDER MARK}").strip()
    if match := re.fullmatch(r"(?i)(?:ANSI|OEM)?\s*(8859)?-?([0-9]+)", name):
        name = f"iso8859-{match[2]}" if match[1] else f"cp{match[2]}"
    with suppress(LookupError, ValueError):
        return codecs.lookup(name).name if b" 1".decode(name) == " 1" else None
    return None


def shp_status(content: bytes) -> str:
    """Return ``invalid`` (bad header), ``truncated`` (shorter than declared) or ``ok``."""
    if (
        len(content) < SHP_HEADER_BYTES
        or struct.unpack_from(">i", content)[0] != SHP_FILE_CODE
    ):
        return "invalid"
    return (
        "truncated"
        if len(content) < 2 * struct.unpack_from(">I", content, 24)[0]
        else "ok"
    )


def find_record_offsets(content: bytes, start: int) -> np.ndarray:
    """Return the offset of each complete record from ``start``, plus the final end offset."""
    unpack_word_count = struct.Struct(">4xI").unpack_from
    offsets = [start]
    while start + _COORDINATES_OFFSET <= len(content):
        end = start + _SHAPE_TYPE_OFFSET + 2 * unpack_word_count(content, start)[0]
        if not start + _COORDINATES_OFFSET <= end <= len(content):
            break
        offsets.append(start := end)
    return np.array(offsets)


def shp_runs(content: bytes, length: int) -> Iterator[bytes]:
    """Yield chunks of up to ``length`` complete records from a valid ``.shp`` file."""
    offsets = (
        find_record_offsets(content, SHP_HEADER_BYTES)
        if shp_status(content) != "invalid"
        else []
    )
    for start in range(0, len(offsets) - 1, length):
        chunk_offsets = offsets[start : start + length + 1]
        yield content[chunk_offsets[0] : chunk_offsets[-1]]


def dbf_runs(content: bytes, length: int) -> Iterator[bytes]:
    """Yield chunks of up to ``length`` complete ``.dbf`` rows, each prefixed with the header."""
    table = read_attributes(content)
    for start in range(0, len(table.rows), length):
        yield table.header + table.rows[start : start + length].tobytes()


def read_shape_types(content: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the shape type of each record."""
    return _read_numbers_at(content, offsets[:-1] + _SHAPE_TYPE_OFFSET, "<i4")


def read_shapes(records: bytes) -> dict[str, pa.Array]:
    """Parse each record's ``shape_type``, plus ``x`` and ``y`` (points) or ``rings`` (polygons)."""
    offsets = find_record_offsets(records, 0)
    types = read_shape_types(records, offsets)
    is_point = np.isin(types, POINT_SHAPE_TYPES) & (
        np.diff(offsets) >= _POINT_END_OFFSET
    )
    x, y = np.full((2, len(types)), np.nan)
    x[is_point] = _read_numbers_at(
        records, offsets[:-1][is_point] + _COORDINATES_OFFSET, "<f8"
    )
    y[is_point] = _read_numbers_at(
        records, offsets[:-1][is_point] + _COORDINATES_OFFSET + 8, "<f8"
    )

    n_rings = np.zeros(len(types), np.int32)
    ring_sizes = []
    vertices = []
    for i in np.flatnonzero(np.isin(types, POLYGON_SHAPE_TYPES)):
        sizes, coordinates = _parse_rings(records[offsets[i] : offsets[i + 1]])
        n_rings[i] = len(sizes)
        ring_sizes += sizes
        vertices.append(coordinates)
    flat_coords = np.frombuffer(b"".join(vertices), "<f8")
    points = pa.StructArray.from_arrays(
        [flat_coords[::2], flat_coords[1::2]], ["x", "y"]
    )
    rings = _to_list_array(n_rings, _to_list_array(ring_sizes, points))
    return {
        "shape_type": pa.array(types),
        "x": pa.array(x),
        "y": pa.array(y),
        "rings": rings,
    }


def read_attributes(content: bytes | None) -> DbfTable:
    """Parse a ``.dbf`` file. Return an empty table if it is missing or its header is invalid."""
    empty_table = DbfTable(b"", {}, np.zeros((0, 1), np.uint8))
    if content is None or len(content) <= _DBF_BLOCK_BYTES:
        return empty_table
    n_rows, header_bytes, row_bytes = struct.unpack_from("<4xIHH", content)
    if not _DBF_BLOCK_BYTES < header_bytes <= len(content):
        return empty_table

    fields, offset = {}, 1
    for pos in range(
        _DBF_BLOCK_BYTES, header_bytes - _DBF_BLOCK_BYTES + 1, _DBF_BLOCK_BYTES
    ):
        if content[pos] == _DBF_HEADER_TERMINATOR:
            break
        name, type_code, width, decimals = struct.unpack_from("<11sB4xBB", content, pos)
        name = name.split(b"\0")[0].decode(errors="replace")
        fields[name] = DbfField(chr(type_code), offset, width, decimals)
        offset += width
    if offset > row_bytes:
        return empty_table
    n_rows = min(n_rows, (len(content) - header_bytes) // row_bytes)
    rows = np.frombuffer(content, np.uint8, n_rows * row_bytes, header_bytes)
    return DbfTable(content[:header_bytes], fields, rows.reshape(n_rows, row_bytes))


def _decode_to_utf8(cell: bytes, codec: str) -> bytes | None:
    with suppress(UnicodeError):
        return cell.decode(codec).encode()
    return None


def _parse_rings(record: bytes) -> tuple[list[int], bytes]:
    """Return a polygon record's ring sizes and vertex bytes, both empty if it is malformed."""
    if len(record) < _RING_STARTS_OFFSET:
        return [], b""
    n_rings, n_vertices = struct.unpack_from("<II", record, _RING_COUNT_OFFSET)
    vertices_start = _RING_STARTS_OFFSET + 4 * n_rings
    vertices_end = vertices_start + _VERTEX_BYTES * n_vertices
    if vertices_end > len(record):
        return [], b""
    ring_starts = (
        *struct.unpack_from(f"<{n_rings}I", record, _RING_STARTS_OFFSET),
        n_vertices,
    )
    sizes = [end - start for start, end in zip(ring_starts, ring_starts[1:])]
    is_valid = ring_starts[0] == 0 and min(sizes, default=0) > 0
    return (sizes, record[vertices_start:vertices_end]) if is_valid else ([], b"")


def _read_numbers_at(content: bytes, offsets: np.ndarray, dtype: str) -> np.ndarray:
    byte_indices = offsets[:, None] + np.arange(np.dtype(dtype).itemsize)
    return np.frombuffer(content, np.uint8)[byte_indices].view(dtype).ravel()


def _to_list_array(sizes, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )
