"""Tests for the date, ratio, bucketing and SQL literal helpers."""

import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from innmart.functions.dates import iso_weekday, utc_date, week_within_year
from innmart.functions.measures import day_bucket, percentage, ratio
from innmart.functions.text import sql_literal
from innmart.operators.bookings import conform_bookings
from tests.compare import collect_column
from tests.made_up import MICROSECOND, MIDNIGHT, staged


def evaluate(spark, expression, **columns):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_valid_dates_and_nulls_invalid_ones(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = [
        (2024, " FEBRUARY ", 29, " 2024-2-29 ", datetime.date(2024, 2, 29)),
        (1000, "January", 1, "1000-01-01", datetime.date(1000, 1, 1)),
        (1582, "October", 10, "1582-10-10", datetime.date(1582, 10, 10)),
        (9999, "december", 31, "9999-12-31", datetime.date(9999, 12, 31)),
        (2023, "February", 29, "2023-02-29", None),
        (999, "May", 1, "0999-05-01", None),
        (10000, "May", 1, "10000-5-1", None),
        (2023, "Feb", 1, "2023-02", None),
        (2023, "\tMay", 1, "\t2023-5-1", None),
        (2023, "May", 0, "2023-5-1T", None),
        (None, None, None, None, None),
    ]
    input_columns = (
        "arrival_date_year",
        "arrival_date_month",
        "arrival_date_day_of_month",
        "reservation_status_date",
    )
    silver = conform_bookings(
        staged(spark, *(dict(zip(input_columns, case)) for case in cases))
    )
    for column in ("arrival_date", "reservation_status_date"):
        assert collect_column(silver, column, "psa_row_id") == [
            case[-1] for case in cases
        ]


def test_week_and_weekday_at_year_boundaries(spark):
    days = [
        datetime.date(2015, 7, 1),
        datetime.date(2016, 1, 1),
        datetime.date(2018, 12, 31),
    ]
    assert evaluate(spark, week_within_year(col("day")), day=days) == [27, 0, 53]
    assert evaluate(spark, iso_weekday(col("day")), day=days) == [3, 5, 1]


def test_utc_date_ignores_the_session_time_zone(spark):
    timestamps = [
        MIDNIGHT,
        MIDNIGHT - MICROSECOND,
        MIDNIGHT.replace(year=1969) - MICROSECOND,
    ]
    assert evaluate(spark, utc_date("at"), at=timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    just_below_midpoint = (10**16 - 1, 2 * 10**18)
    numerators, denominators = zip(
        (1, 200), (-1, 200), (1, -200), just_below_midpoint, (1, 0), (None, 1)
    )
    cent = Decimal("0.01")
    assert evaluate(
        spark, ratio("top", "bottom"), top=numerators, bottom=denominators
    ) == [cent, -cent, -cent, 0, None, None]
    assert evaluate(
        spark, percentage("part", "whole"), part=[23, 1], whole=[160, -1]
    ) == [Decimal("14.38"), None]


def test_day_bucket_boundaries(spark):
    days = [-1, 6, 7, 29, 30, 89, 90, 179, 180, None]
    labels = ["<1w", "<1w", "1w–1m", "1w–1m", "1–3m", "1–3m", "3–6m", "3–6m", "6m+"]
    assert evaluate(spark, day_bucket("days"), days=days) == [*labels, None]
    assert evaluate(spark, day_bucket("days", label_unknown=True), days=days) == [
        *labels,
        "6m+",
    ]


@pytest.mark.parametrize(
    "text", ["L'Hôtel", "back\\slash\\", "${spark.app.name} {x}", "\\u0041", "🌴\n"]
)
def test_sql_literal_round_trips_special_characters(spark, text):
    assert spark.sql(f"SELECT {sql_literal(text)}").first()[0] == text
