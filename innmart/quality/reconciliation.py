"""Reconcile staging with the fact table, explaining the bookings that the classic lookup rules drop or duplicate."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit, when

from innmart.functions.measures import sum_money
from innmart.model.rules import CLASSIC_REQUIRED_COLUMNS
from innmart.model.tables import Table
from innmart.operators.bookings import with_revenue, with_total_nights
from innmart.operators.lookup import lookup_join
from innmart.sources.datasets import read_staged
from innmart.sources.scratch import materialize, create_scratch_warehouse

DROPPED_BOOKINGS = Table("quarantine_dropped_bookings")


def is_dropped() -> Column:
    """Return whether a staged booking has a null in a required lookup column, so no dimension member can match."""
    return reduce(or_, (col(name).isNull() for name in CLASSIC_REQUIRED_COLUMNS))


def find_dropped_bookings(staged_df: DataFrame) -> DataFrame:
    """Return the full staged rows that would be dropped, with the offending `null_columns` and the `lost_revenue`."""
    null_columns = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in CLASSIC_REQUIRED_COLUMNS)
    )
    return with_revenue(with_total_nights(staged_df.where(is_dropped()))).select(
        *staged_df.columns,
        null_columns.alias("null_columns"),
        col("est_room_revenue").alias("lost_revenue")
    )


def reconcile(staged_df: DataFrame) -> DataFrame:
    """Compare staging and fact row counts and revenue per hotel, with counts of dropped and duplicated rows."""
    join_keys = ["country", "is_repeated_guest"]
    is_type_missing = coalesce("customer_type", lit("")) == ""
    ambiguous_keys_df = materialize(
        staged_df.where(is_type_missing)
        .groupBy(join_keys)
        .agg(count("customer_type").between(1, count("*") - 1).alias("has_both"))
        .where("has_both")
    )
    fact_row_count = (
        when(is_dropped(), 0).when(is_type_missing & col("has_both"), 2).otherwise(1)
    )
    return (
        lookup_join(
            with_revenue(with_total_nights(staged_df)), ambiguous_keys_df, join_keys
        )
        .withColumn("copies", fact_row_count)
        .groupBy("hotel")
        .agg(
            count("*").alias("staged_rows"),
            count_if(col("copies") == 0).alias("dropped_rows"),
            count_if(col("copies") == 2).alias("doubled_rows"),
            F.sum("copies").alias("fact_rows"),
            sum_money("est_room_revenue").alias("staged_revenue"),
            sum_money(col("est_room_revenue") * col("copies")).alias("fact_revenue"),
        )
    )


def quarantine_dropped_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the staged bookings that the classic lookups silently drop, with the cause and the lost revenue."""
    quarantined_df = create_scratch_warehouse(spark).replace(
        DROPPED_BOOKINGS, find_dropped_bookings(read_staged(spark, data_dir))
    )
    return quarantined_df.select("psa_row_id", "hotel", "null_columns", "lost_revenue")


def reconcile_staging_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue per hotel between staging and a fact table built under the classic rules."""
    return reconcile(read_staged(spark, data_dir))
