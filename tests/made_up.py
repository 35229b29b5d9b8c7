"""Synthetic test data. The hotels are fictional, and malformed text is intentional."""

import datetime
import random
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from innmart.model.dimensions import BOOKING_ATTR, CUSTOMER, DATE, HOTEL, MARKET
from innmart.model.fields import BOOKING_FIELDS, FIELD_NAMES
from innmart.model.tables import (
    CORRECTED_COLUMNS,
    CORRECTIONS,
    EXPORT_LINES,
    STAGING,
    Table,
)
from innmart.sources.datasets import (
    DATASET_TABLES,
    MART_DIMENSIONS,
    MART_FACT,
    STAGED_BOOKINGS,
)

HEADER = ",".join(FIELD_NAMES)
MIDNIGHT = datetime.datetime(2023, 6, 1, tzinfo=datetime.timezone.utc)
HOUR = datetime.timedelta(hours=1)
MICROSECOND = datetime.timedelta(microseconds=1)

DEFAULT_BOOKING = {
    **dict.fromkeys(FIELD_NAMES, 0),
    "hotel": "Resort Hotel",
    "lead_time": 10,
    "arrival_date_year": 2023,
    "arrival_date_month": "July",
    "arrival_date_week_number": 27,
    "arrival_date_day_of_month": 6,
    "stays_in_week_nights": 1,
    "adults": 2,
    "meal": "BB",
    "country": "XAA",
    "market_segment": "Direct",
    "distribution_channel": "Direct",
    "reserved_room_type": "A",
    "assigned_room_type": "A",
    "deposit_type": "None",
    "agent": None,
    "company": None,
    "customer_type": "Transient",
    "adr": Decimal(100),
    "reservation_status": "Departed",
    "reservation_status_date": "2023-07-07",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,4)": pa.decimal128(10, 4),
    "decimal(14,4)": pa.decimal128(14, 4),
}


def to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((field.name, _ARROW_TYPES[field.dtype]) for field in table.fields),
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def staged_rows(*overrides: dict) -> list[dict]:
    """Return one default booking per dict of overrides, with IDs starting at 1."""
    return [
        {"psa_row_id": n, **DEFAULT_BOOKING, "load_ts": MIDNIGHT, **override}
        for n, override in enumerate(overrides, 1)
    ]


def staged(spark: SparkSession, *overrides: dict) -> DataFrame:
    return make_df(spark, STAGING, staged_rows(*overrides))


def make_correction(correction_id: int, psa_row_id: int, **overrides) -> dict:
    defaults = {name: DEFAULT_BOOKING[name] for name in CORRECTED_COLUMNS}
    timestamps = {
        "changed_ts": MIDNIGHT + correction_id * HOUR,
        "received_ts": MIDNIGHT + 24 * HOUR,
    }
    return {
        "correction_id": correction_id,
        "psa_row_id": psa_row_id,
        "is_deleted": False,
        **defaults,
        **timestamps,
        **overrides,
    }


def make_csv_line(**overrides: object) -> str:
    """Return the default booking as a CSV export line, with overrides written verbatim."""
    return ",".join(
        "NULL" if value is None else str(value)
        for value in {**DEFAULT_BOOKING, **overrides}.values()
    )


def write_csv(
    directory: Path, *lines: str, name: str = "export.csv", line_end: str = "\n"
) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    (directory / name).write_bytes(
        "".join(line + line_end for line in (HEADER, *lines)).encode()
    )
    return str(directory)


def make_export_rows(files: dict[int, list[str]]) -> list[dict]:
    """Build export archive rows from a mapping of file ID to lines, header first."""
    numbered_lines = [
        (file_id, n, line)
        for file_id, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return [
        {
            "line_id": line_id,
            "file_id": file_id,
            "line_no": n,
            "raw_line": line,
            "received_ts": MIDNIGHT,
        }
        for line_id, (file_id, n, line) in enumerate(numbered_lines, 1)
    ]


def write_dataset(directory: Path, rows_by_table: dict[Table, list[dict]]) -> str:
    """Write the rows as a Parquet dataset and return its path. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for table in DATASET_TABLES:
        pq.write_table(
            to_arrow_table(table, rows_by_table.get(table, [])),
            directory / f"{table.name}.parquet",
        )
    return str(directory)


_EDGE_CASE_COUNTS = [None, 0, 1, 2, 7, 255]
_EDGE_CASE_VALUES = {
    "hotel": [
        None,
        "",
        "resort hotel",
        "Resort Hotel ",
        "Hôtel Øst",
        "Ho\u0302tel Øst",
        "HOTEL ØST",
        'A "B", C',
        "🌴" * 30,
    ],
    "is_canceled": [1, 1, 1, 2],
    "lead_time": [None, 0, 6, 7, 29, 30, 89, 90, 179, 180, 65535],
    "arrival_date_year": [None, 0, 999, 10000, 2020, 2021, 2022, 2024, 2024],
    "arrival_date_month": [
        None,
        "",
        "Jul",
        " JANUARY ",
        "february",
        "December",
        "July\t",
        "Juli",
    ],
    "arrival_date_day_of_month": [None, 0, 1, 28, 29, 30, 31, 32, 255],
    "is_repeated_guest": [1, 2],
    "agent": [0, 1, 2, 3, 4, 4294967295],
    "company": [0, 1, 2, 9, 4294967295],
    "adr": [
        None,
        *map(
            Decimal,
            (
                "0",
                "-6.38",
                "10.005",
                "99.9999",
                "100.0001",
                "999999.9999",
                "-999999.9999",
            ),
        ),
    ],
    "reservation_status_date": [
        None,
        "",
        "2023-7-5",
        " 2023-6-6 ",
        "2023-02-30",
        "0999-01-01",
        "2023-7-5\n",
        "5/7/2023",
    ],
}
_EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        " ",
        "NULL",
        '"NULL"',
        "\\N",
        "null",
        " n/a ",
        "NaN",
        "2.0",
        "2.5",
        "-0.4",
        "-0.5",
        "-3",
        "+80",
        ".5",
        "5.",
    ),
    *(
        "14d",
        "1e3",
        " 7 ",
        "\t7",
        "€120",
        '"95,50"',
        "255.5",
        "0.00005",
        "1.00000001",
        "-",
        ".",
    ),
    *("9" * 40, "0" * 40 + "7"),
    *(
        '"a ""b"" c"',
        'a"b',
        ' "a"',
        '""',
        '""""',
        "a\\",
        "a\rb",
        "🌴" * 60,
        "x" * 5000,
        "65536",
        "999999.99995",
        "٣",
    ),
]


def _get_edge_case_values(name: str) -> list:
    is_text = isinstance(DEFAULT_BOOKING.get(name), str)
    return _EDGE_CASE_VALUES.get(
        name, [None, "", "é", "E", "e "] if is_text else _EDGE_CASE_COUNTS
    )


def _make_edge_case_bookings(
    rng: random.Random, count: int, edge_case_rate: float
) -> list[dict]:
    return [
        {
            **DEFAULT_BOOKING,
            **{
                name: rng.choice(_get_edge_case_values(name))
                for name in FIELD_NAMES
                if rng.random() < edge_case_rate
            },
        }
        for _ in range(count)
    ]


def _make_edge_case_export_lines(rng: random.Random) -> list[dict]:
    def format_line(booking: dict) -> str:
        text_fields = {
            field.name: booking[field.name]
            for field in BOOKING_FIELDS
            if field.is_text and booking[field.name]
        }
        quoted = {
            name: '"' + text.replace('"', '""').replace("\n", "") + '"'
            for name, text in text_fields.items()
        }
        return make_csv_line(
            **booking
            | quoted
            | {
                name: rng.choice(_EDGE_CASE_CSV_FIELDS)
                for name in FIELD_NAMES
                if rng.random() < 0.1
            }
        )

    lines = [
        format_line(booking) for booking in _make_edge_case_bookings(rng, 300, 0.08)
    ]
    malformed_lines = [
        "",
        " \t",
        "\r",
        "\x1a\r",
        "\0a\0b",
        "#1",
        "\ufeffx",
        "x\r\r",
        ",",
        '"',
        'x,"open, to the end',
        "end of export",
    ]
    malformed_lines += [HEADER, ' Hotel ,"IS_CANCELED"', lines[0] + ","]
    reordered_header = ",".join([*reversed(FIELD_NAMES[:20]), "hotel", "unknown"])
    rows = make_export_rows(
        {
            -4: [HEADER, *lines[:200], *malformed_lines, lines[0]],
            0: [
                "\ufeff"
                + ",".join(f'" {name.upper()} "' for name in FIELD_NAMES)
                + "\r",
                *(x + "\r" for x in lines[200:240]),
            ],
            2: [HEADER + ",", *reversed(lines[200:240]), ""],
            3: [HEADER, *lines[200:240], lines[200]],
            5: [HEADER],
            6: [HEADER, ""],
            7: [reordered_header, *lines[240:280], "1,2"],
            8: ["", HEADER, *lines[280:290]],
            2**40: ["dropped, so this file has no header", *lines[290:]],
        }
    )
    second_header = {
        **rows[0],
        "line_id": -1,
        "file_id": 3,
        "raw_line": reordered_header,
    }
    return [row for row in rows if (row["file_id"], row["line_no"]) != (2**40, 1)] + [
        second_header
    ]


def _make_edge_case_mart(rng: random.Random) -> dict[Table, list[dict]]:
    days = [
        datetime.date(year, 7, 1) + datetime.timedelta(rng.randrange(70))
        for year in (2021, 2022, 2023) * 25
    ]
    members_by_dimension = {
        HOTEL: [
            {"hotel_code": code}
            for code in ["Resort Hotel"] * 3
            + _EDGE_CASE_VALUES["hotel"][1:5]
            + ["x" * 31]
        ],
        DATE: [{"full_date": day} for day in [datetime.date(1900, 1, 1)] * 2 + days],
        MARKET: _make_edge_case_bookings(rng, 12, 0.4),
        CUSTOMER: _make_edge_case_bookings(rng, 20, 0.4)
        + [{**DEFAULT_BOOKING, "country": "🌴" * size} for size in (10, 11)],
        BOOKING_ATTR: _make_edge_case_bookings(rng, 60, 0.2)
        + [{**DEFAULT_BOOKING, "agent": agent} for agent in (-1, 5, 6, 2**32)],
    }
    tables, foreign_keys = {}, {}
    for dimension, members in members_by_dimension.items():
        surrogate_keys = rng.sample(range(-3, len(members)), len(members))
        foreign_keys[dimension.fact_key] = surrogate_keys * 4 + [
            None,
            len(members) + 1,
            len(members) + 2,
        ]
        tables[MART_DIMENSIONS[dimension]] = [
            {**member, dimension.key: key, "load_ts": MIDNIGHT}
            for member, key in zip(members, surrogate_keys)
        ]
    values_by_column = {
        **dict.fromkeys(
            (
                "stays_weekend_nights",
                "stays_week_nights",
                "adults",
                "children",
                "babies",
            ),
            [*_EDGE_CASE_COUNTS, -1, 32767],
        ),
        **foreign_keys,
        "is_canceled": [0, 0, 0, 0, 1, 1, 2, None],
        "lead_time": [-1, 70000, *_EDGE_CASE_VALUES["lead_time"]],
        "total_nights": [None, -2, 0, 1, 2, 3, 40, 400],
        "adr": _EDGE_CASE_VALUES["adr"],
        "est_room_revenue": [
            None,
            *map(
                Decimal,
                ("0", "0.0001", "-12.76", "20.01", "100.005", "9999999999.9999"),
            ),
        ],
        "load_ts": [MIDNIGHT + hours * HOUR for hours in range(9)],
    }
    fact_rows = [
        {
            "booking_key": 3 * n - 9,
            **{name: rng.choice(values) for name, values in values_by_column.items()},
        }
        for n in range(600)
    ]
    return {**tables, MART_FACT: fact_rows + fact_rows[:20] + fact_rows[:5]}


def make_edge_case_tables(seed: int = 0) -> dict[Table, list[dict]]:
    """Generate small tables with nulls, duplicates, ties, extreme values and zero, negative or orphan keys."""
    rng = random.Random(seed)
    bookings = _make_edge_case_bookings(rng, 500, 0.15)
    bookings += rng.choices(bookings[:10], k=40)
    load_timestamps = [
        MIDNIGHT + days * 24 * HOUR - offset
        for days in range(4)
        for offset in (0 * MICROSECOND, MICROSECOND)
    ]
    row_ids = rng.sample(range(-50, 2000), len(bookings) - 1) + [2**50]
    corrections = []
    for correction_id in range(-5, 400):
        changed_ts = rng.choice(load_timestamps) + rng.choice(
            (0 * HOUR, HOUR, 48 * HOUR)
        )
        corrections.append(
            make_correction(
                correction_id,
                rng.choice(
                    [row_ids[-1], rng.choice(row_ids[:150]), rng.randrange(-50, 2000)]
                ),
                is_deleted=rng.random() < 0.2,
                changed_ts=changed_ts,
                received_ts=changed_ts
                + rng.choice(
                    (-HOUR, HOUR, 168 * HOUR, 168 * HOUR + MICROSECOND, 400 * HOUR)
                ),
                **{
                    name: rng.choice(_get_edge_case_values(name))
                    for name in CORRECTED_COLUMNS
                    if rng.random() < 0.6
                },
            )
        )
    tables = {
        EXPORT_LINES: _make_edge_case_export_lines(rng),
        STAGED_BOOKINGS: [
            {"psa_row_id": row_id, **row, "load_ts": rng.choice(load_timestamps)}
            for row_id, row in zip(row_ids, bookings)
        ],
        CORRECTIONS: corrections + rng.choices(corrections, k=60),
        **_make_edge_case_mart(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
