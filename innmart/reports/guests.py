"""Reports on guest origin countries, travel agents and room assignments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    year,
)

from innmart.functions.measures import (
    count_canceled,
    is_valid_account,
    percentage,
    sum_money,
    sum_or_zero,
)
from innmart.model.dimensions import BOOKING_ATTR, CUSTOMER, DATE, HOTEL
from innmart.operators.star import Star
from innmart.sources.datasets import read_mart
from innmart.sources.scratch import materialize


def _with_share_of_bookings(df: DataFrame, *partition_columns: str) -> DataFrame:
    group_total = F.sum("bookings").over(Window.partitionBy(*partition_columns))
    return (
        df.withColumn("whole", group_total)
        .withColumn("share_pct", percentage("bookings", "whole"))
        .drop("whole")
    )


def get_top_agents(star: Star, top_n: int = 5) -> DataFrame:
    """Return each hotel's top agents by revenue, with their share of the hotel's total agent revenue.

    The number of agents grows with the data, so hotel totals use a separate aggregation instead of the ranking
    window. This lets Spark limit each task to its top N agents per hotel before the shuffle.
    """
    agent_totals_df = materialize(
        star.resolve(BOOKING_ATTR, HOTEL)
        .where(is_valid_account("agent"))
        .groupBy("hotel_code", "agent")
        .agg(
            count("*").alias("bookings"),
            count_canceled().alias("canceled"),
            sum_money("est_room_revenue").alias("revenue"),
        )
    )
    revenue_rank = row_number().over(
        Window.partitionBy("hotel_code").orderBy(desc("revenue"), "agent")
    )
    return (
        agent_totals_df.withColumn("place", revenue_rank)
        .where(col("place") <= top_n)
        .join(
            agent_totals_df.groupBy("hotel_code").agg(
                sum_money("revenue").alias("whole")
            ),
            "hotel_code",
        )
        .withColumn("share_pct", percentage("revenue", "whole"))
        .select(
            "hotel_code",
            "place",
            "agent",
            "bookings",
            "canceled",
            "revenue",
            "share_pct",
        )
    )


def compute_room_reassignments(star: Star) -> DataFrame:
    """Count active bookings by hotel, reserved and assigned room type, with their share of the reserved type."""
    totals_df = (
        star.active()
        .resolve(BOOKING_ATTR, HOTEL)
        .where("reserved_room_type IS NOT NULL AND assigned_room_type IS NOT NULL")
        .groupBy("hotel_code", "reserved_room_type", "assigned_room_type")
        .agg(
            count("*").alias("bookings"),
            sum_or_zero("total_nights").alias("room_nights"),
        )
    )
    return _with_share_of_bookings(totals_df, "hotel_code", "reserved_room_type")


def compute_origin_mix(star: Star) -> DataFrame:
    """Aggregate active bookings by year and country, with each country's share of the year's bookings."""
    totals_df = (
        star.active()
        .dated()
        .resolve(HOTEL, DATE, CUSTOMER)
        .groupBy(year("full_date").alias("year"), "country")
        .agg(
            count("*").alias("bookings"),
            count_if(col("is_repeated_guest") == 1).alias("repeat_bookings"),
            count_if((col("children") > 0) | (col("babies") > 0)).alias(
                "family_bookings"
            ),
            count_distinct("hotel_code").alias("hotels"),
            sum_money("est_room_revenue").alias("revenue"),
        )
    )
    return _with_share_of_bookings(totals_df, "year")


def top_agents_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hotel's top five travel agents by revenue, with their revenue share."""
    return get_top_agents(read_mart(spark, data_dir))


def room_reassignment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each hotel assigned a different room type from the one reserved."""
    return compute_room_reassignments(read_mart(spark, data_dir))


def guest_origin_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, repeat and family bookings, distinct hotels and revenue by origin country and year."""
    return compute_origin_mix(read_mart(spark, data_dir))
