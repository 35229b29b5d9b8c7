"""Compute the three dashboard KPIs for all hotels in a single pass over the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from innmart.functions.dates import year_month
from innmart.functions.measures import day_bucket_sql, ratio
from innmart.model.dimensions import DATE, HOTEL, MARKET
from innmart.operators.lookup import lookup_join
from innmart.operators.star import Star
from innmart.sources.datasets import read_mart

# SQL expressions for each KPI: (filter condition, group label, numerator, denominator).
_KPI_DEFINITIONS = {
    "adr_month": (
        "is_canceled = 0 AND ym IS NOT NULL",
        "ym",
        "adr * total_nights",
        "total_nights",
    ),
    "cancel_by_channel": (
        "has_market",
        "distribution_channel",
        "100 * is_canceled",
        "is_canceled IS NOT NULL",
    ),
    "leadtime_buckets": (
        "is_canceled = 0",
        day_bucket_sql("lead_time", label_unknown=True),
        "NULL",
        "NULL",
    ),
}


def compute_kpis_by_hotel(star: Star) -> DataFrame:
    """Compute each hotel's KPI view results in long format. Uses one aggregation, so the fact may be a stream."""
    months_df = star.members[DATE].select(
        col(DATE.key).alias(DATE.fact_key), year_month("full_date").alias("ym")
    )
    channels_df = star.members[MARKET].select(
        MARKET.key, "distribution_channel", lit(True).alias("has_market")
    )
    stack_args = ", ".join(
        f"'{kpi}', {condition}, {label}, CAST({numerator} AS DECIMAL(21,4)), CAST({denominator} AS INT)"
        for kpi, (condition, label, numerator, denominator) in _KPI_DEFINITIONS.items()
    )
    bookings_df = lookup_join(star.resolve(HOTEL), months_df, [DATE.fact_key])
    return (
        lookup_join(bookings_df, channels_df, [MARKET.fact_key])
        .selectExpr(
            "hotel_code",
            f"stack(3, {stack_args}) AS (kpi, counts, label, amount, weight)",
        )
        .where("counts")
        .groupBy("hotel_code", "kpi", "label")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("weight").alias("weight"),
            count("*").alias("bookings"),
        )
        .select(
            "hotel_code",
            "kpi",
            "label",
            ratio("amount", "weight").alias("kpi_value"),
            when(col("kpi") != "adr_month", col("bookings")).alias("bookings"),
        )
    )


def all_hotel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly ADR, cancellations by channel and lead times for every hotel in the mart, not just the resort."""
    return compute_kpis_by_hotel(read_mart(spark, data_dir))
