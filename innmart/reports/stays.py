"""Reports on nightly occupancy, revenue by stay month and booking pace."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from innmart.functions.dates import year_month
from innmart.functions.measures import (
    MONEY_TOTAL_TYPE,
    party_size,
    sum_money,
    sum_or_zero,
)
from innmart.model.dimensions import DATE, HOTEL
from innmart.operators.bookings import conform_bookings
from innmart.operators.star import Star
from innmart.sources.datasets import read_mart, read_staged

PACE_DAYS = (0, 7, 30, 90, 180)


def compute_nightly_occupancy(star: Star) -> DataFrame:
    """Compute rooms, guests and revenue per hotel and occupied night.

    `arrival_revenue` is the full revenue of the stays that start on that night.

    To avoid exploding stays into one row per night, each stay emits a positive delta on arrival and a negative
    delta on departure. A running sum per hotel then gives the totals that apply until the next change.
    """
    stays_df = (
        star.active()
        .where("total_nights > 0")
        .dated()
        .resolve(HOTEL, DATE)
        .groupBy("hotel_code", "full_date", "total_nights")
        .agg(
            count("*").alias("rooms"),
            F.sum(party_size()).alias("guests"),
            sum_or_zero("adr").alias("revenue"),
        )
    )
    arrival_sql = "full_date, rooms, guests, revenue, revenue * total_nights"
    departure_sql = "date_add(full_date, total_nights), -rooms, -guests, -revenue, NULL"
    deltas_df = (
        stays_df.selectExpr(
            "hotel_code",
            f"stack(2, {arrival_sql}, {departure_sql}) AS (day, rooms, guests, revenue, arriving)",
        )
        .groupBy("hotel_code", "day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rooms", "guests", "revenue", "arriving")
            )
        )
    )
    window = Window.partitionBy("hotel_code").orderBy("day")
    running_totals = {
        name: F.sum(name).over(window) for name in ("rooms", "guests", "revenue")
    }
    return (
        deltas_df.withColumns(
            {**running_totals, "next_change": lead("day").over(window)}
        )
        .where("rooms > 0")
        .withColumn("night", explode(sequence("day", date_sub("next_change", 1))))
        .select(
            "hotel_code",
            "night",
            "rooms",
            "guests",
            col("revenue").cast(MONEY_TOTAL_TYPE),
            when(col("night") == col("day"), col("arriving")).alias("arrival_revenue"),
        )
    )


def compute_stay_month_revenue(star: Star) -> DataFrame:
    """Aggregate revenue per hotel and month, attributed both by stay night and by arrival date."""
    return (
        compute_nightly_occupancy(star)
        .groupBy("hotel_code", trunc("night", "month").alias("ym"))
        .agg(
            F.sum("rooms").alias("room_nights"),
            sum_money("revenue").alias("stay_revenue"),
            sum_money("arrival_revenue").alias("arrival_revenue"),
        )
        .withColumn("ym", year_month("ym"))
    )


def compute_booking_pace(
    staged_df: DataFrame, days_out: tuple[int, ...] = PACE_DAYS
) -> DataFrame:
    """Compute on-the-books totals per hotel and arrival month at each `days_out` offset before a booking's arrival.

    Cancelled bookings with no cancellation date are treated as never having been on the books.
    """
    is_canceled = col("is_canceled") == 1

    def build_pace_metrics(days: int) -> Column:
        is_on_books = (col("lead_time") >= days) & (
            ~is_canceled | (col("notice") < days)
        )
        return struct(
            lit(days).alias("days_out"),
            count_if(is_on_books).alias("bookings"),
            sum_or_zero(when(is_on_books, col("total_nights"))).alias("room_nights"),
            count_if(is_on_books & is_canceled).alias("later_canceled"),
        )

    return (
        conform_bookings(staged_df)
        .where("lead_time IS NOT NULL AND arrival_date IS NOT NULL")
        .withColumn("notice", datediff("arrival_date", "reservation_status_date"))
        .groupBy("hotel", trunc("arrival_date", "month").alias("month"))
        .agg(array(*map(build_pace_metrics, days_out)).alias("books"))
        .select("hotel", year_month("month").alias("ym"), inline("books"))
    )


def nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rooms, guests and room revenue per hotel and night, excluding the departure day."""
    return compute_nightly_occupancy(read_mart(spark, data_dir)).drop("arrival_revenue")


def revenue_by_stay_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report room revenue by stay month, alongside the arrival-month revenue that dashboards use."""
    return compute_stay_month_revenue(read_mart(spark, data_dir))


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-the-books bookings and room nights at fixed numbers of days before arrival, per hotel and month."""
    return compute_booking_pace(read_staged(spark, data_dir))
