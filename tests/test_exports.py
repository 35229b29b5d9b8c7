"""Tests for parsing CSV exports. All lines are synthetic, and malformed ones are intentional."""

import csv
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from innmart.functions.csv_lines import split_fields
from innmart.model.tables import EXPORT_LINES
from innmart.quality.deliveries import ACCEPTED_LINES, quarantine_malformed_lines
from tests.compare import collect_column, collect_row_counts
from tests.made_up import HEADER, make_csv_line, make_export_rows, make_df

CONVERSIONS = {
    "adults": {
        "2": 2,
        "": 0,
        "NULL": None,
        '"NULL"': None,
        "\\N": None,
        "null": 0,
        "300": 255,
        "-3": 0,
        "2.5": 3,
        ".5": 1,
    },
    "agent": {
        "14d": 14,
        " +80 ": 80,
        "\t7": 0,
        "1e3": 1,
        "€120": 0,
        "9" * 400: 4294967295,
        "0" * 400 + "7": 7,
    },
    "is_canceled": {"NULL": 0, "2": 2, "yes": 0},
    "children": {
        "": None,
        " n/a ": None,
        "NaN": None,
        "null": None,
        " 2 ": 2,
        "2.9": 2,
        "-1": 255,
        "-0.5": 0,
        "two": 0,
    },
    "adr": {
        "10.00005": Decimal("10.0001"),
        "-10.00005": Decimal("-10.0001"),
        '"95,50"': 95,
        "-" + "9" * 30: Decimal("-999999.9999"),
    },
    "country": {
        "": "",
        " x ": " x ",
        "🌴" * 11: "🌴" * 10,
        '"a,""b"""': 'a,"b"',
        'a"b\\': 'a"b\\',
        "a\rb": "a\rb",
        "\0x": "\0x",
    },
}


def make_export_lines_df(spark, files):
    return make_df(spark, EXPORT_LINES, make_export_rows(files))


def test_split_fields_matches_stdlib_csv_reader(spark):
    rng = random.Random(0)

    def generate_field() -> str:
        text = "".join(rng.choices('a," \\', k=rng.randrange(4)))
        must_quote = "," in text or text.startswith('"')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else text
        )

    lines = [
        ",".join(generate_field() for _ in range(rng.randint(2, 5)))
        + rng.choice(("", "", ',"open, "" end'))
        for _ in range(3000)
    ]
    split_df = make_export_lines_df(spark, {1: lines}).withColumn(
        "fields", split_fields(col("raw_line"))
    )
    assert collect_column(split_df, "fields", "line_no") == [
        next(csv.reader([line])) for line in lines
    ]


def test_each_line_is_either_accepted_or_quarantined(spark, warehouse):
    malformed_lines = ["", HEADER, "a,b", make_csv_line() + ","]
    quarantined = quarantine_malformed_lines(
        warehouse,
        make_export_lines_df(
            spark, {1: [HEADER, make_csv_line(adults="x"), *malformed_lines]}
        ),
    )
    assert collect_column(quarantined, "raw_line", "line_no") == malformed_lines
    assert collect_column(quarantined, "reason", "line_no") == [
        "blank",
        "repeated_header",
        "too_few_fields",
        "too_many_fields",
    ]
    assert collect_row_counts(warehouse.relation(ACCEPTED_LINES), "line_no") == {
        (2,): 1
    }
