"""Small edge-case tables. All names, malformed lines and corrupt files are synthetic test data."""

from datetime import UTC, date, datetime, timedelta
from math import inf, nan

from tests.shapefile_bytes import build_dbf, make_hole, make_shell, build_shp

HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Fare,Embarked,Remarks"
BIG_ID = 2**62 + 1
MAX_INT = 2**31 - 1


def make_date(day_offset):
    return (
        None if day_offset is None else date(2024, 2, 15) + timedelta(days=day_offset)
    )


def make_timestamp(hours):
    return datetime(2024, 2, 15, tzinfo=UTC) + timedelta(hours=hours)


def make_line_rows(**files):
    numbered_lines = [
        (f"{name}.csv", line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines)]


# (day offset, view count) reports, keyed by video ID.
_REPORTS = {
    1: [(0, 100), (1, 100), (18, 900), (19, 900), (19, 900)],
    2: [(0, 100), (19, 200)],
    3: [(0, 500), (19, 400)],
    4: [(0, 2), (1, 3), (18, 3), (19, 4)],
    5: [(0, 800), (19, 0)],
    6: [(0, 0), (5, 700), (19, 700), (None, 9_000)],
    7: [(9, 5), (9, 5), (9, 6), (10, None), (11, -4)],
    8: [(None, None), (3, None)],
    9: [(None, 7)],
    10: [(2, 1), (17, 5_000)],
    11: [(day, day % 4) for day in range(20)],
    BIG_ID: [(0, MAX_INT), (4, MAX_INT), (19, MAX_INT)],
}

_PASSENGERS = [
    (
        i,
        i % 3 % 2,
        i % 3 + 1,
        "Made, Up",
        sex,
        20.0 + i,
        i % 2,
        0,
        float(i % 4),
        port,
        None,
    )
    for i, (sex, port) in enumerate(
        zip(
            ["male", "female", "", "male "] * 6,
            ["K", "K", "A", "\U0001f6a2", "￮", "k"] * 4,
        )
    )
]

TABLES = {
    "video_counts": [
        (
            video_id,
            count,
            make_date(day),
            make_timestamp(24 * (day or 0) + position // 2),
        )
        for video_id, reports in _REPORTS.items()
        for position, (day, count) in enumerate(reports)
    ],
    "video_features": [
        (1, 60, "English", make_date(-10), "720p"),
        (2, 0, "english", make_date(30), "720p"),
        (3, None, "", None, None),
        (4, 60, 'Other, "made up"\nover two lines', make_date(-1), "240p"),
        (6, 61, None, make_date(-10), "1080p"),
        (11, 5, " Español ", make_date(0), "480p"),
        (BIG_ID, MAX_INT, "Español", make_date(-3), "360p"),
        (99, None, None, None, None),
    ],
    "video_ratings": [
        (1, 1, 3, make_timestamp(1)),
        (1, 2, 1, make_timestamp(1)),
        (2, 1, 1, make_timestamp(2)),
        (2, 2, 2, make_timestamp(2)),
        (1, 1, 1, make_timestamp(1)),
        (BIG_ID, BIG_ID, 3, make_timestamp(71.99)),
        (1, 2, 3, make_timestamp(72)),
        (1, 2, 3, make_timestamp(72)),
        (2, BIG_ID, 1, make_timestamp(100)),
        (7, 1, 2, make_timestamp(120)),
        (8, 50, 2, make_timestamp(143.99)),
        (9, None, 2, make_timestamp(500)),
        (9, 1, None, make_timestamp(500)),
    ],
    "passengers": [
        *_PASSENGERS,
        (100, None, 1, None, "never seen", 30.0, 0, 0, 9.0, "K", None),
        (101, None, 1, None, "male", 30.0, 0, None, 9.0, "K", None),
        (102, 2, 1, None, "male", 30.0, 0, 0, 9.0, "K", None),
        (103, 1, 1, None, "male", nan, 0, 0, -0.0, "K", None),
        (104, 0, None, None, None, None, None, None, nan, None, None),
    ],
    "passenger_lines": make_line_rows(
        dirty=[
            HEADER,
            '1,1,1,"Made, ""Up""",female,30,0,0,7.25,K,',
            '1,1,1,"Made, ""Up""",female,30,0,0,7.25,K,',
            ',,2,back\\slash, male ,.5,+1,-0,1e2,"A","cut, short',
            '9223372036854775807,0,"3",in"side,male,4.,0,0,0,Q,""',
            "9223372036854775808,0,3,x,male,4,0,0,0,K,",
            "2,0,2147483648,x,male,4,0,0,0,K,",
            "2,0,2.5,x,male,4,0,0,0,K,",
            "2,0,3,x,male, 4,0,0,0,K,",
            "2,0,3,x,male,NaN,0,0,1.5f,K,",
            "2,0,3,Made, Up,male,4,0,0,0,K,",
            '2,0,3,"Made, Up,male,4,0,0,0,K,',
            "2;0;3;x;male;4;0;0;0;K;",
            ",,,,,,,,,,",
            ",,,,,,,,,,,",
            " ",
            "",
            HEADER,
        ],
        typed=[
            'int,big,real,day,bad day,"no, values",',
            "-1,1,1,2024-02-29,2023-02-29,,٣",
            "+2147483647,2147483648,-.5E+3,,2024-01-01,,1",
            "wrong,width",
        ],
        headless=["", "1,2"],
        bare=[HEADER],
    ),
    "point_lines": make_line_rows(
        first=[
            "0,0",
            "0,0",
            "2,0",
            ' 1.5e0 ,"+.5",extra',
            "",
            "x,y",
            "NaN,1",
            "3",
            ",4",
            "1;2",
        ],
        second=[
            "9999.999999999999999999994,-0.000000000000000000005",
            "9999.999999999999999999995,1",
            "10000,1",
            "-1E+3,1e-30",
            "1e5,0.1",
        ],
    ),
    "map_points": [
        *(
            (
                i,
                float(i % 13 - 1),
                float(i // 13 - 1),
                ["a", "A", None][i % 3],
                make_timestamp(i),
            )
            for i in range(13 * 13)
        ),
        *(
            (1_000 + i, x, 0.0, "pile", make_timestamp(i))
            for i, x in enumerate([0.0, -0.0, 0.0])
        ),
        (2_000, nan, 1.0, "broken", make_timestamp(1)),
        (2_001, 1.0, inf, "broken", make_timestamp(1)),
        (2_002, None, 1.0, "broken", make_timestamp(1)),
        (2_003, 13.0, 11.0, "a", make_timestamp(1)),
        (2_004, 1e30, 5.0, "stray", make_timestamp(1)),
        (BIG_ID, -4e9, -7e9, "stray", make_timestamp(1)),
    ],
    "crowd_points": [
        *((i, i % 7 / 64, i // 7 / 64) for i in range(49)),
        (50, 0.0, 0.0),
        (51, -2.0, 0.0),
        (52, nan, None),
        (BIG_ID, 1e30, inf),
    ],
    "map_zones": [
        (
            1,
            "ring",
            "park",
            "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 8 2, 8 8, 2 8, 2 2))",
        ),
        (2, None, None, "\tpolygon((5 0,10 5,10 5,5 1e1,\n0 5,+5.0 0)) "),
        (
            3,
            "island",
            "Park",
            "MULTIPOLYGON (((0 0, 0 9, 9 9, 9 0, 0 0), (1 1, 8 1, 8 8, 1 8, 1 1)),"
            " ((3 3, 3 6, 6 6, 6 3, 3 3)))",
        ),
        (4, "comb", "park", "POLYGON ((0 0, 8 0, 8 8, 6 2, 4 8, 2 2, 0 8, 0 0))"),
        (
            5,
            "vast",
            None,
            "POLYGON ((-1e10 -1e10, 1e10 -1e10, -1e10 1e10, -1e10 -1e10))",
        ),
        (6, "empty", "park", "POLYGON ((50 50, 51 50, 51 51, 50 50))"),
        (7, "dot", "park", "POLYGON ((3 3, 3 3, 3 3, 3 3))"),
        (8, "open", "park", "POLYGON ((0 0, 9 0, 9 9, 0 9))"),
        (9, "short", "park", "POLYGON ((0 0, 9 0, 0 0))"),
        (10, "cut", "park", "POLYGON ((0 0, 9 0, 9 9, 0 0)"),
        (11, "solid", "park", "POLYGON ((0 0 1, 9 0 1, 9 9 1, 0 0 1))"),
        (12, "spot", "park", "POINT (1 1)"),
        (13, "line", "road", "LINESTRING (0 0, 1 1)"),
        (14, "void", "road", "POLYGON EMPTY"),
        (15, "blank", "road", ""),
        (16, "none", "road", None),
    ],
    "landmarks": [
        (5, "twin", "POINT (1 1)"),
        (4, "twin", " point( 1.0\t1e0 ) "),
        (3, "tie", "POINT (5 1)"),
        (6, "inner", "Point(4.5 4.5)"),
        (7, "far", "POINT (-1000 -1000)"),
        (8, "comma", "POINT (1, 1)"),
        (9, "cut", "POINT (1 1"),
        (10, "void", "POINT EMPTY"),
        (11, "area", "POLYGON ((0 0, 1 0, 1 1, 0 0))"),
        (12, "none", None),
    ],
    "shape_files": [
        (
            "polygons/a.shp",
            build_shp(
                [
                    [
                        make_shell(0, 0, 9, 9),
                        make_hole(1, 1, 8, 8),
                        make_shell(3, 3, 6, 6),
                    ],
                    None,
                ]
            ),
        ),
        (
            "points/a.shp",
            build_shp([(0.5, 0.5), (2.0, 2.0), (4.0, 4.0), (4.0, 4.0), (0.0, 4.0)]),
        ),
        (
            "points/a.dbf",
            build_dbf([("made up", "1", "2.5", "20240229", "T")] * 4, deleted=[3]),
        ),
        ("points/a.shx", b"unused"),
        ("points/b.shp", b"made-up error text"),
    ],
}
