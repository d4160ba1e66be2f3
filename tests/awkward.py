"""Small edge-case tables with skewed keys, duplicates, ties, unusual whitespace and malformed lines.

All names and values are synthetic, and the malformed data is intentional.
"""

import csv
import io
import math
import random
from datetime import date

from fishplate.sources import schemas, tables as names
from tests.support import build_line_rows

PADDING = [
    "",
    "",
    "",
    " ",
    "\t",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE} ",
    "\N{IDEOGRAPHIC SPACE}",
    "\x85",
]
BLANK_VALUES = [None, "", " ", "  ", "\t", "\N{NO-BREAK SPACE}"]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
VALID_NUMBER_STRINGS = ["25", "25.0", "1e-2", "+.5", "-0", "7.", "0", "-3.25", "1E3"]
INVALID_NUMBER_STRINGS = (
    "N/A nan inf 2D 1F >3 37,5 1e999 0x10 1_0 . \N{ARABIC-INDIC DIGIT THREE}".split()
)
DATE_STRINGS = [
    "2011-03-04",
    "2012-02-29",
    "2010-12-31",
    "2011-02-29",
    "2011-3-4",
    "2011-03-04 10:00",
    "04/03/2011",
]
# These two characters sort differently by code point than by UTF-16 code unit.
HIGH_CODE_POINT_CHARS = ["\N{FULLWIDTH TILDE}", "\N{STEAM LOCOMOTIVE}"]
WORDS = [
    "A",
    "a",
    "O'Hara",
    'say "when"',
    "x, y",
    "a/b=c",
    "back\\slash",
    "É",
    *HIGH_CODE_POINT_CHARS,
]

COLUMN_VALUES = {
    "division": ["AP"] * 4 + ["01", "a/b"],
    "sub_division": ["BIG SANDY"] * 8 + ["Big Sandy", *WORDS],
    "subdivision": ["BIG SANDY"] * 4 + ["Big Sandy", *WORDS[:4]],
    "defect_type": ["TDD"] * 5
    + ["tdd", "TD", "BHB", "BB", "HW", "SW", "TW", *HIGH_CODE_POINT_CHARS],
    "exception_type": ["DIP"] * 5 + WORDS,
    "prefix": ["P", "Q"],
    "joint_weld": ["J", "W", " ", None],
    "size": [
        0.0,
        -0.0,
        5.0,
        5.0,
        12.0,
        12.0,
        20.0,
        35.5,
        50.0,
        699.0,
        700.0,
        999.0,
        1000.0,
    ],
    "age": [-1.0, 1.0, 20.0, 20.0, 40.0, 40.0, 61.0, 61.0, 99.0, 100.0, 1946.0],
    "rolled_year": [64.0, 1940.0, 1941.0, 1975.0, 2001.0],
    "milepost": [-0.5, 0.0, 0.99, 1.0, 17.25],
    "date_found": [
        date(2010, 1, 31),
        date(2011, 12, 31),
        date(2012, 1, 1),
        date(2012, 2, 29),
    ],
    "exception_date": DATE_STRINGS,
    "latitude": ["37.5", "37.51", "40", "-89.5", "90", "0", "1e1", "N/A"],
    "longitude": ["82.25", "82.26", "80", "-100", "-180", "180.5", "-82.25", "nan"],
    "length": VALID_NUMBER_STRINGS,
    "begin_mp": ["4"],
}


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    rail = _generate_records(rng, schemas.RAIL_COLUMNS, 420, COLUMN_VALUES)
    geometry = _generate_records(
        rng,
        schemas.GEOMETRY_COLUMNS,
        200,
        COLUMN_VALUES | {"division": ["APPALACHIAN"] * 5 + ["B"]},
    )
    return {
        names.RAIL_DEFECTS: rail,
        names.GEOMETRY_DEFECTS: geometry,
        names.RAIL_CSV: build_line_rows(
            _make_rail_file(rng, rail[:60]),
            ["only a header"],
            _make_rail_file(rng, rail[60:70]),
        ),
        names.GEOMETRY_CSV: build_line_rows(*_make_geometry_files(geometry)),
        names.NUMERIC_CSV: build_line_rows(
            [
                "a,b,label",
                *[_make_numeric_line(rng) for _ in range(80)],
                "",
                "1,2",
                "1,2,",
            ]
        ),
        names.LIBSVM: build_line_rows(LIBSVM_LINES, LIBSVM_LINES[:6] * 5),
        names.LOCATIONS: [
            {"line_text": _make_location_line(rng, record)} for record in geometry
        ],
        names.DIVISION_CODES: [
            dict(zip(schemas.DIVISION_CODES.names, row)) for row in DIVISION_CODES
        ],
    }


DIVISION_CODES = [
    (5, "01", "APPALACHIAN"),
    (2, "AP", " APPALACHIAN\t"),
    (3, "a/b", "B"),
]
LIBSVM_LINES = [
    *[
        "1 1:2 3:-0.5",
        "0 1:0 2:1e2",
        "  1.0   2:+.5  9:1 ",
        "0",
        "-0 01:4",
        "2.5 1:1 7:3",
        "",
        "  ",
        "# 1 1:1",
    ],
    *[
        "? 1:1",
        "1 0:1",
        "1 2:1 1:1",
        "1 1:1 1:2",
        "1 1:",
        "1 50:nan",
        "1 1:1e999",
        "1e999 1:1",
        "1 99999999999:1",
    ],
]


def _generate_records(
    rng: random.Random, columns: tuple[str, ...], count: int, column_values: dict
) -> list[dict]:
    """Generate records, a third of which are duplicates of one record. Row IDs have gaps and exceed 32 bits."""
    records = [
        {name: _cell(rng, name, column_values) for name in columns}
        for _ in range(count * 2 // 3)
    ]
    duplicate_record = {
        name: _candidate_values(name, column_values)[0] for name in columns
    }
    records += [duplicate_record] * (count - len(records))
    rng.shuffle(records)
    return [
        {"row_id": row_id, **record}
        for row_id, record in zip(rng.sample(range(2**40), count), records)
    ]


def _candidate_values(name: str, column_values: dict) -> list:
    if name in column_values:
        return column_values[name]
    if name in schemas.RAIL_NUMERIC_COLUMNS:
        return [0.0, 10.25, 55.0, 132.0]
    return (
        VALID_NUMBER_STRINGS + INVALID_NUMBER_STRINGS
        if name in schemas.GEOMETRY_NUMERIC_COLUMNS
        else WORDS
    )


def _cell(rng: random.Random, name: str, column_values: dict):
    value = rng.choice(_candidate_values(name, column_values))
    if rng.random() < 0.03:
        return rng.choice(
            {str: BLANK_VALUES, float: NON_FINITE_VALUES}.get(type(value), [None])
        )
    return (
        rng.choice(PADDING) + value + rng.choice(PADDING)
        if isinstance(value, str)
        else value
    )


def _format_csv_line(cells: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(cells)
    return buffer.getvalue()


def _make_csv_file(header: list[str], rows: list[list]) -> list[str]:
    lines = [_format_csv_line([index, *cells]) for index, cells in enumerate(rows)]
    malformed_lines = [
        "",
        lines[0] + ",extra",
        lines[0].rpartition(",")[0] + ',"cut',
        lines[0] + '"stray',
    ]
    return [_format_csv_line(["", *header]), *lines, *malformed_lines]


def _make_rail_file(rng: random.Random, records: list[dict]) -> list[str]:
    noise_values = [
        "NA",
        " #N/A ",
        "NULL",
        "NaN",
        "null",
        *INVALID_NUMBER_STRINGS,
        *DATE_STRINGS,
    ]
    rows = [[record[name] for name in schemas.RAIL_COLUMNS] for record in records]
    rows = [
        [rng.choice(noise_values) if rng.random() < 0.2 else cell for cell in row]
        for row in rows
    ]
    return _make_csv_file(["not", "a", "real header"], rows)


def _make_geometry_files(records: list[dict]) -> list[list[str]]:
    columns = list(schemas.GEOMETRY_COLUMNS)

    def make_file(
        header: list[str], column_order: list[str], file_records: list[dict]
    ) -> list[str]:
        raw_header = [f" {name.upper().replace('_', ' ')}\t" for name in header]
        return _make_csv_file(
            raw_header,
            [[record[name] for name in column_order] for record in file_records],
        )

    return [
        make_file(columns, columns, records[:120]),
        make_file(columns[::-1], columns[::-1], records[120:150]),
        make_file(
            "curve remarks curve exception_type".split(),
            "curve car track exception_type".split(),
            records[150:170],
        ),
        [',"CUT HEADER', *make_file(columns, columns, records[170:])[1:]],
    ]


def _make_numeric_line(rng: random.Random) -> str:
    number_strings = (
        VALID_NUMBER_STRINGS * 8 + ["", "0e0", "0.0"] * 8 + INVALID_NUMBER_STRINGS
    )
    return ",".join(
        rng.choice(PADDING) + rng.choice(number_strings)
        for _ in range(rng.randint(3, 7))
    )


def _make_location_line(rng: random.Random, record: dict) -> str:
    fields = [
        record[name] or ""
        for name in ("exception_type", "latitude", "longitude", "status")
    ]
    return ", ".join(fields[: rng.choice([1, 2, 3, 3, 3, 3, 4])])
