"""Reports on cancellation rates and the revenue lost to cancellations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff

from innmart.functions.measures import (
    count_canceled,
    day_bucket,
    percentage,
    stay_value,
    sum_money,
)
from innmart.model.dimensions import BOOKING_ATTR, MARKET
from innmart.operators.bookings import conform_bookings
from innmart.operators.star import Star
from innmart.sources.datasets import read_mart, read_staged


def compute_cancellation_rates(star: Star) -> DataFrame:
    """Compute the cancellation rate by channel, deposit type and lead time bucket, where `is_canceled` is 0 or 1."""
    return (
        star.where("is_canceled IN (0, 1)")
        .resolve(BOOKING_ATTR, MARKET)
        .groupBy(
            "distribution_channel",
            "deposit_type",
            day_bucket("lead_time").alias("bucket"),
        )
        .agg(count("*").alias("bookings"), count_canceled().alias("canceled"))
        .withColumn("cancel_pct", percentage("canceled", "bookings"))
    )


def compute_cancellation_losses(staged_df: DataFrame) -> DataFrame:
    """Sum lost nights and revenue by hotel, deposit type and bucketed days between cancellation and arrival."""
    return (
        conform_bookings(staged_df.where("is_canceled = 1"))
        .withColumn("notice", datediff("arrival_date", "reservation_status_date"))
        .groupBy("hotel", "deposit_type", day_bucket("notice").alias("bucket"))
        .agg(
            count("*").alias("bookings"),
            F.sum("total_nights").alias("lost_nights"),
            sum_money(stay_value()).alias("lost_revenue"),
        )
    )


def cancellation_by_lead_and_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellation rates by channel, deposit type and lead time across all hotels."""
    return compute_cancellation_rates(read_mart(spark, data_dir))


def cancellation_notice_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the value of cancelled stays by hotel, deposit type and notice period."""
    return compute_cancellation_losses(read_staged(spark, data_dir))
