"""Extract dimension members from bookings and resolve natural keys to surrogate keys."""

import datetime
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    date_from_unix_date,
    dayofmonth,
    grouping,
    lit,
    month,
    monthname,
    nullif,
    quarter,
    unix_date,
    weekofyear,
    when,
    year,
)

from innmart.functions.dates import UNKNOWN_DATE, iso_weekday, week_within_year
from innmart.model.dimensions import CUSTOMER, DATE, HOTEL, MARKET, Dimension
from innmart.model.rules import MatchingRules
from innmart.operators.lookup import lookup_join
from innmart.operators.star import Members

# Fallback range for the date dimension when no booking has an arrival date.
DEFAULT_CALENDAR = (datetime.date(2015, 1, 1), datetime.date(2017, 12, 31))

# Bounds the task size, since one mistyped year can extend the calendar to three million days.
DAYS_PER_TASK = 100_000


def generate_calendar_days(
    df: DataFrame, day: Column, fallback: tuple[datetime.date, datetime.date]
) -> DataFrame:
    """Generate a `full_date` row for every date from the minimum to the maximum `day`, and the unknown date once."""
    dates = (
        coalesce(F.min(day), lit(fallback[0])),
        coalesce(F.max(day), lit(fallback[1])),
        lit(UNKNOWN_DATE),
    )
    start, end, unknown_day = df.agg(*map(unix_date, dates)).first()
    num_days = end - start + (1 if start <= unknown_day <= end else 2)
    days_df = df.sparkSession.range(
        start, start + num_days, numPartitions=math.ceil(num_days / DAYS_PER_TASK)
    )
    epoch_day = when(F.col("id") <= end, F.col("id")).otherwise(unknown_day)
    return days_df.select(date_from_unix_date(epoch_day).alias("full_date"))


def get_required_calendar_days(
    bookings_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Return the dates the calendar must contain to be contiguous and cover every booking's `full_date`."""
    days_df = bookings_df.select("full_date").unionByName(
        calendar_df.select("full_date")
    )
    return generate_calendar_days(
        days_df, nullif("full_date", lit(UNKNOWN_DATE)), (UNKNOWN_DATE, UNKNOWN_DATE)
    )


def has_true_weekdays(calendar_df: DataFrame) -> bool:
    """Return whether the calendar's `day_of_week` holds ISO weekdays rather than the classic week numbers."""
    return calendar_df.where(
        F.col("day_of_week") != iso_weekday(F.col("full_date"))
    ).isEmpty()


def with_derived_attributes(
    members: DataFrame, dimension: Dimension, true_weekdays: bool = True
) -> DataFrame:
    """Add the attributes derived from the natural key, unless already present. Only the date dimension has any."""
    if all(field.name in members.columns for field in dimension.attributes):
        return members
    day = F.col("full_date")
    return members.withColumns(
        {
            "year": year(day),
            "month_num": month(day),
            "month_name": monthname(day),
            "day_of_month": dayofmonth(day),
            "day_of_week": iso_weekday(day) if true_weekdays else week_within_year(day),
            "week_of_year": weekofyear(day),
            "quarter_num": quarter(day),
        }
    )


def count_bookings_by_member(
    bookings_df: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> Members:
    """Count `bookings` per natural key for each low-cardinality dimension, in a single pass.

    The counts can replace the full bookings when extracting a dimension's members. `store` materializes them.
    The booking attribute dimension is excluded: it grows with the bookings and uses less memory when grouped alone.
    """
    groupings = {dim: dim.natural for dim in (HOTEL, MARKET, CUSTOMER)} | {
        DATE: [*DATE.natural, "arrival_date"]
    }
    subject = coalesce(
        *(when(grouping(cols[0]) == 0, dim.subject) for dim, cols in groupings.items())
    )
    grouped = bookings_df.groupingSets(
        list(groupings.values()), *(col for cols in groupings.values() for col in cols)
    )
    counts = store(grouped.agg(subject.alias("subject"), count("*").alias("bookings")))
    return {
        dim: counts.where(F.col("subject") == dim.subject).select(
            *groupings[dim], "bookings"
        )
        for dim in groupings
    }


def extract_natural_keys(
    bookings_df: DataFrame, dimension: Dimension, rules: MatchingRules
) -> DataFrame:
    """Return the distinct natural keys of a dimension built from these bookings.

    A null hotel becomes the unknown member only if the matching rules allow a booking to join to it.
    """
    if dimension == DATE:
        return generate_calendar_days(
            bookings_df, F.col("arrival_date"), DEFAULT_CALENDAR
        )
    keys_df = bookings_df.select(dimension.natural).distinct()
    return (
        keys_df.dropna()
        if dimension == HOTEL and "hotel_code" not in rules.null_matches_null
        else keys_df
    )


def find_new_natural_keys(
    keys_df: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the distinct natural keys in `keys_df` that are not yet in the dimension. Comparison is null-safe."""
    return keys_df.subtract(members.select(dimension.natural).distinct())


def build_member_rows(
    keys_df: DataFrame, dimension: Dimension, true_weekdays: bool
) -> DataFrame:
    """Build dimension rows from distinct natural keys, sorted so surrogate keys assigned on write follow that order."""
    return with_derived_attributes(
        keys_df, dimension, true_weekdays
    ).sortWithinPartitions(dimension.natural)


def _normalize_join_column(name: str, rules: MatchingRules) -> Column:
    return coalesce(name, lit("")) if name in rules.null_matches_empty else F.col(name)


def deduplicate_members(
    members: DataFrame, dimension: Dimension, rules: MatchingRules
) -> DataFrame:
    """Deduplicate members on their normalized natural key, keeping the smallest surrogate key."""
    grouped = members.groupBy(
        *(_normalize_join_column(name, rules).alias(name) for name in dimension.natural)
    )
    return grouped.agg(F.min(dimension.key).alias(dimension.key))


def attach_dimension_keys(
    bookings: DataFrame, members: Members, rules: MatchingRules, how: str = "inner"
) -> DataFrame:
    """Join bookings to each dimension on its natural key and add the matching surrogate key.

    Multiple matches produce multiple rows. Unmatched bookings are dropped, or get a null key if `how` is "left".
    """
    null_safe = {f"_{name}" for name in rules.null_matches_null}
    df = bookings
    for dimension, dim_df in members.items():
        key_cols = {
            f"_{name}": _normalize_join_column(name, rules)
            for name in dimension.natural
        }
        lookup_df = dim_df.withColumns(key_cols).select(
            F.col(dimension.key).alias(dimension.fact_key), *key_cols
        )
        sample_df = bookings.withColumns(key_cols)
        df = lookup_join(
            df.withColumns(key_cols),
            lookup_df,
            list(key_cols),
            how,
            null_safe,
            sample_df,
        ).drop(*key_cols)
    return df
