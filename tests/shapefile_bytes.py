"""A minimal shapefile writer. A shape is None, an ``(x, y)`` tuple, or a list of rings."""

import struct
from itertools import accumulate

# Name, type, width and decimal count of each attribute.
FIELDS = (
    ("NAME", "C", 24, 0),
    ("CODE", "N", 6, 0),
    ("HEIGHT", "F", 8, 1),
    ("SURVEYED", "D", 8, 0),
    ("ACTIVE", "L", 1, 0),
)


def make_shell(xmin, ymin, xmax, ymax):
    return [(xmin, ymin), (xmin, ymax), (xmax, ymax), (xmax, ymin), (xmin, ymin)]


def make_hole(xmin, ymin, xmax, ymax):
    return make_shell(xmin, ymin, xmax, ymax)[::-1]


def build_shp(shapes):
    contents = [
        shape if isinstance(shape, bytes) else _encode_shape(shape) for shape in shapes
    ]
    body = b"".join(
        struct.pack(">ii", record_number, len(content) // 2) + content
        for record_number, content in enumerate(contents, 1)
    )
    file_length_words = (100 + len(body)) // 2
    return (
        struct.pack(">i20xi", 9994, file_length_words)
        + struct.pack("<ii64x", 1000, 5)
        + body
    )


def build_dbf(rows, deleted=(), fields=FIELDS):
    """Encode rows of str or bytes values as a DBF file. ``deleted`` holds 1-based row numbers."""
    widths = [width for _, _, width, _ in fields]
    header = struct.pack(
        "<B3xIHH20x", 3, len(rows), 33 + 32 * len(fields), 1 + sum(widths)
    )
    for name, field_type, width, decimals in fields:
        header += struct.pack(
            "<11sc4xBB14x", name.encode(), field_type.encode(), width, decimals
        )
    body = b""
    for row_number, row in enumerate(rows, 1):
        cells = (cell if isinstance(cell, bytes) else cell.encode() for cell in row)
        body += b"*" if row_number in deleted else b" "
        body += b"".join(
            cell.ljust(width) for cell, width in zip(cells, widths, strict=True)
        )
    return header + b"\r" + body + b"\x1a"


def _encode_shape(shape):
    if shape is None:
        return struct.pack("<i", 0)
    if isinstance(shape, tuple):
        return struct.pack("<idd", 1, *shape)
    *ring_offsets, n_vertices = accumulate(map(len, shape), initial=0)
    coords = [coord for ring in shape for vertex in ring for coord in vertex]
    struct_format = f"<i32xii{len(ring_offsets)}i{len(coords)}d"
    return struct.pack(
        struct_format, 5, len(ring_offsets), n_vertices, *ring_offsets, *coords
    )
