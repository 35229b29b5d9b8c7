"""Date expressions. Invalid dates and dates outside the years 1000 to 9999 become null instead of failing the job."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    try_element_at,
    try_make_timestamp_ntz,
    unix_micros,
    unix_seconds,
    weekday,
    weekofyear,
    when,
)

from innmart.functions.text import keyword

# The date dimension's unknown member, referenced by bookings without a date.
UNKNOWN_DATE = datetime.date(1900, 1, 1)

MONTH_NAMES = "January February March April May June July August September October November December".split()

SECONDS_PER_DAY = 86_400


def _index_of(value: Column, choices: Iterable[str]) -> Column:
    entries = ", ".join(
        f"'{choice}', {position}S" for position, choice in enumerate(choices, start=1)
    )
    return try_element_at(expr(f"map({entries})"), value)


def month_number(name: Column) -> Column:
    """Convert a full English month name to 1-12, ignoring case and surrounding spaces."""
    exact_match = _index_of(name, MONTH_NAMES)
    return coalesce(exact_match, _index_of(keyword(name), map(str.lower, MONTH_NAMES)))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from a numeric year, month and day."""
    zero = lit(0)
    valid_year = when(year.between(1000, 9999), year)
    return try_make_timestamp_ntz(valid_year, month, day, zero, zero, zero).cast("date")


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string. Month and day do not need to be zero-padded."""
    return when(text.rlike(r"^ *[1-9]\d{3}-\d\d?-\d\d? *\z"), text.try_cast("date"))


def year_month(date: Column | str) -> Column:
    """Format a date as a year-month label, such as 2024-07."""
    return date_format(date, "yyyy-MM")


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday, from 1 for Monday to 7 for Sunday."""
    return weekday(date) + 1


def week_within_year(date: Column) -> Column:
    """Return the ISO week number, using 0 if the week belongs to the previous year and 53 if to the next."""
    week, month = weekofyear(date), F.month(date)
    return (
        when((month == 1) & (week >= 52), 0)
        .when((month == 12) & (week == 1), 53)
        .otherwise(week)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds elapsed between two timestamp columns."""
    return unix_micros(end) - unix_micros(start)
