"""Revenue and average daily rate (ADR) reports over time and by market, for every hotel.

Bookings are pre-aggregated before any window, rollup or cube. The input size of those steps therefore depends on
the calendar and dimension cardinality, not on the number of bookings per hotel.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    lit,
    month,
    quarter,
    trunc,
    unix_date,
    when,
    year,
)

from innmart.functions.dates import year_month
from innmart.functions.measures import (
    MONEY_TOTAL_TYPE,
    count_canceled,
    percentage,
    ratio,
    sum_money,
    sum_or_zero,
)
from innmart.model.dimensions import CUSTOMER, DATE, HOTEL, MARKET
from innmart.model.tables import Table
from innmart.operators.star import Star
from innmart.sources.datasets import read_mart
from innmart.sources.scratch import create_scratch_warehouse

SCORECARD = Table("hotel_scorecard")


def build_scorecard(star: Star) -> DataFrame:
    """Aggregate monthly metrics per hotel. ADR excludes nights with a null rate so that they do not lower it."""
    active_nights = when(col("is_canceled") == 0, col("total_nights"))
    return (
        star.dated()
        .resolve(HOTEL, DATE)
        .groupBy("hotel_code", trunc("full_date", "month").alias("ym"))
        .agg(
            count("*").alias("bookings"),
            count_canceled().alias("canceled"),
            sum_or_zero(active_nights).alias("room_nights"),
            sum_money("est_room_revenue").alias("revenue"),
            F.sum(col("adr") * active_nights).alias("earned"),
            F.sum(when(col("adr").isNotNull(), active_nights)).alias("rated_nights"),
        )
        .withColumns({"ym": year_month("ym"), "adr": ratio("earned", "rated_nights")})
        .drop("earned", "rated_nights")
    )


def build_calendar_rollup(star: Star) -> DataFrame:
    """Roll up bookings and revenue by hotel, year, quarter and month (depths 1 to 4), with a grand total (depth 0)."""
    levels = ["hotel_code", "year", "quarter_num", "month_num"]
    agg_exprs = [
        sum_or_zero("bookings").alias("bookings"),
        sum_money("revenue").alias("revenue"),
    ]
    monthly_df = (
        star.resolve(HOTEL, DATE)
        .groupBy("hotel_code", trunc("full_date", "month").alias("month"))
        .agg(count("*").alias("bookings"), F.sum("est_room_revenue").alias("revenue"))
        .withColumns(
            {
                "year": year("month"),
                "quarter_num": quarter("month"),
                "month_num": month("month"),
            }
        )
    )
    subtotals_df = monthly_df.groupingSets(
        [levels[:depth] for depth in range(1, len(levels) + 1)], *levels
    ).agg((len(levels) - bit_count(grouping_id())).alias("depth"), *agg_exprs)
    total_df = monthly_df.select(lit(0).alias("depth"), *agg_exprs)
    return subtotals_df.unionByName(total_df, allowMissingColumns=True).select(
        "depth", *levels, "bookings", "revenue"
    )


def build_booking_cube(star: Star) -> DataFrame:
    """Build a cube over four attributes. The `rolled_up` bitmask distinguishes subtotal nulls from null values."""
    cube_columns = [
        "market_segment",
        "distribution_channel",
        "customer_type",
        "is_repeated_guest",
    ]
    return (
        star.resolve(MARKET, CUSTOMER)
        .groupBy(cube_columns)
        .agg(
            count("*").alias("bookings"),
            count_canceled().alias("canceled"),
            F.sum("est_room_revenue").alias("revenue"),
        )
        .cube(cube_columns)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("bookings").alias("bookings"),
            F.sum("canceled").alias("canceled"),
            sum_money("revenue").alias("revenue"),
        )
        .select("rolled_up", *cube_columns, "bookings", "canceled", "revenue")
    )


def compute_year_over_year(star: Star) -> DataFrame:
    """Compute each hotel's monthly revenue from active bookings, with year-to-date totals and year-over-year growth."""
    month_window = Window.partitionBy("hotel_code").orderBy(
        col("year") * 12 + col("month_num")
    )
    ytd_window = Window.partitionBy("hotel_code", "year").orderBy("month_num")
    return (
        star.active()
        .dated()
        .resolve(HOTEL, DATE)
        .groupBy(
            "hotel_code",
            year("full_date").alias("year"),
            month("full_date").alias("month_num"),
        )
        .agg(sum_money("est_room_revenue").alias("revenue"))
        .withColumn(
            "prior_revenue", F.max("revenue").over(month_window.rangeBetween(-12, -12))
        )
        .select(
            "hotel_code",
            "year",
            "month_num",
            "revenue",
            F.sum("revenue")
            .over(ytd_window)
            .cast(MONEY_TOTAL_TYPE)
            .alias("ytd_revenue"),
            "prior_revenue",
            percentage("revenue - prior_revenue", "prior_revenue", precision=24).alias(
                "growth_pct"
            ),
        )
    )


def compute_rolling_adr(star: Star, window_days: int = 28) -> DataFrame:
    """Compute night-weighted ADR per hotel and arrival date over the trailing `window_days` calendar days."""
    window = (
        Window.partitionBy("hotel_code")
        .orderBy(unix_date("full_date"))
        .rangeBetween(1 - window_days, 0)
    )
    nights_column = f"nights_{window_days}d"
    return (
        star.active()
        .where("adr IS NOT NULL AND total_nights > 0")
        .dated()
        .resolve(HOTEL, DATE)
        .groupBy("hotel_code", "full_date")
        .agg(
            count("*").alias("arrivals"),
            F.sum("total_nights").alias(nights_column),
            F.sum(col("adr") * col("total_nights")).alias("earned"),
        )
        .withColumns(
            {
                nights_column: F.sum(nights_column).over(window),
                "earned": F.sum("earned").over(window),
            }
        )
        .withColumn(f"adr_{window_days}d", ratio("earned", nights_column))
        .drop("earned")
    )


def hotel_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each hotel's monthly bookings, cancellations, room nights, revenue and ADR (excluding null rates)."""
    return create_scratch_warehouse(spark).replace(
        SCORECARD, build_scorecard(read_mart(spark, data_dir))
    )


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue subtotals for drilling down from the grand total to hotel, year, quarter and month."""
    return build_calendar_rollup(read_mart(spark, data_dir))


def market_customer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bookings, cancellations and revenue for every dashboard slice of market and customer attributes."""
    return build_booking_cube(read_mart(spark, data_dir))


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hotel's monthly revenue with the same month of the prior year, with a year-to-date total."""
    return compute_year_over_year(read_mart(spark, data_dir))


def rolling_adr_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hotel's night-weighted ADR over a rolling 28-day window of arrivals."""
    return compute_rolling_adr(read_mart(spark, data_dir))
