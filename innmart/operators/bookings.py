"""Row-level transformations from staged bookings to fact rows. None of them shuffles or filters rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from innmart.functions.dates import (
    UNKNOWN_DATE,
    date_from_parts,
    month_number,
    parse_date,
)
from innmart.functions.measures import add_counts, room_revenue

# Maps staging column names to their star schema names, where the two differ.
STAR_COLUMN_NAMES = {
    "hotel": "hotel_code",
    "stays_in_weekend_nights": "stays_weekend_nights",
    "stays_in_week_nights": "stays_week_nights",
}


def with_arrival_date(staged_df: DataFrame) -> DataFrame:
    """Convert the arrival month to a number and add `arrival_date`. Each is null if it cannot be parsed."""
    year, month, day = map(
        col, ("arrival_date_year", "arrival_date_month", "arrival_date_day_of_month")
    )
    numeric_month_df = staged_df.withColumn("arrival_date_month", month_number(month))
    return numeric_month_df.withColumn(
        "arrival_date", date_from_parts(year, month, day)
    )


def with_total_nights(staged_df: DataFrame) -> DataFrame:
    """Add `total_nights` as the sum of weekend and week nights, treating nulls as 0."""
    return staged_df.withColumn(
        "total_nights", add_counts("stays_in_weekend_nights", "stays_in_week_nights")
    )


def conform_bookings(staged_df: DataFrame) -> DataFrame:
    """Staged bookings with real dates and their total nights; all other columns pass through."""
    enriched_df = with_total_nights(with_arrival_date(staged_df))
    return enriched_df.withColumn(
        "reservation_status_date", parse_date(col("reservation_status_date"))
    )


def with_revenue(bookings_df: DataFrame) -> DataFrame:
    """Add `est_room_revenue`. The input must already have `total_nights`."""
    return bookings_df.withColumn(
        "est_room_revenue", room_revenue().cast("decimal(14,4)")
    )


def to_star_columns(conformed_df: DataFrame) -> DataFrame:
    """Map conformed bookings to the star schema's natural key and measure columns.

    The staging `load_ts` is dropped because star schema rows get their own load timestamp.
    """
    dated_df = conformed_df.withColumn(
        "full_date", coalesce("arrival_date", lit(UNKNOWN_DATE))
    )
    return with_revenue(dated_df).withColumnsRenamed(STAR_COLUMN_NAMES).drop("load_ts")
