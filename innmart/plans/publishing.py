"""Publish a star schema to downstream consumers: the fact table, dashboard views and a denormalized extract."""

from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, year

from innmart.functions.measures import sum_money
from innmart.model.dimensions import DIMENSIONS
from innmart.model.fields import Field, key
from innmart.model.tables import FACT, MEASURE_FIELDS, Table
from innmart.operators.frames import run_concurrently, union_all
from innmart.operators.sizes import estimate_task_count
from innmart.operators.star import Members, Star, fact_table_for, has_member
from innmart.plans.dimensions import import_dimension
from innmart.quality.constraints import require_sound_keys
from innmart.reports.dashboard import DASHBOARD_DIMENSIONS, VIEWS, Dashboard
from innmart.sources.datasets import read_mart
from innmart.sources.scratch import create_scratch_warehouse
from innmart.sources.warehouse import Warehouse, new_batch_name

WIDE_BOOKINGS = Table(
    "wide_bookings",
    (
        key("booking_key"),
        Field("arrival_year", "int"),
        *(field for dimension in DIMENSIONS for field in dimension.natural_fields),
        *MEASURE_FIELDS,
    ),
    folders=("arrival_year",),
    order=("arrival_year", "booking_key"),
)


def get_valid_bookings(star: Star) -> DataFrame:
    """Return deduplicated bookings that have a non-null cancellation flag and a match in every dimension."""
    filtered_star = star.where(col("is_canceled").isNotNull()).without_copies()
    return (
        filtered_star.with_membership()
        .where(reduce(and_, map(has_member, DIMENSIONS)))
        .select(star.fact.columns)
    )


def reload_fact(warehouse: Warehouse, fact: DataFrame, members: Members) -> DataFrame:
    """Atomically replace the published fact table after writing all rows and validating their keys.

    If the write or the validation fails, readers continue to see the previous version.
    """
    return warehouse.replace(
        fact_table_for(fact), fact, partial(require_sound_keys, members=members)
    )


def export_wide_table(warehouse: Warehouse, star: Star) -> DataFrame:
    """Overwrite the wide extract: one row per booking with its dimension attributes, partitioned by arrival year.

    The number of deduplication and write tasks scales with the row count, which keeps task and file sizes stable.
    """
    denormalized = (
        star.without_copies()
        .resolve(*DIMENSIONS, how="left")
        .withColumn("arrival_year", year("full_date"))
    )
    return warehouse.replace(
        WIDE_BOOKINGS,
        denormalized,
        ranges=estimate_task_count(warehouse.spark, star.fact.count()),
    )


def write_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart's fact table for data skipping on hotel, cancellation flag and date; summarize the result."""
    stored_fact = create_scratch_warehouse(spark).replace(
        FACT, read_mart(spark, data_dir).fact
    )
    return stored_fact.groupBy("hotel_key", "is_canceled").agg(
        count("*").alias("bookings"),
        F.min("arrival_date_key").alias("min_date_key"),
        F.max("arrival_date_key").alias("max_date_key"),
        sum_money("est_room_revenue").alias("revenue"),
    )


def publish_dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard views over an empty fact table, load the mart's rows and return each view's row count."""
    warehouse = create_scratch_warehouse(spark)
    mart = read_mart(spark, data_dir)
    run_concurrently(
        spark,
        (
            partial(import_dimension, warehouse, dim, mart.members[dim])
            for dim in DASHBOARD_DIMENSIONS
        ),
    )
    warehouse.create_empty(FACT)
    Dashboard().publish(warehouse)
    warehouse.append(FACT, mart.fact, new_batch_name())
    return union_all(
        warehouse.relation(view).select(
            lit(view).alias("view_name"), count("*").alias("row_count")
        )
        for view in VIEWS
    )


def export_wide_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the mart into one wide extract for BI tools and return the written table."""
    return export_wide_table(
        create_scratch_warehouse(spark), read_mart(spark, data_dir)
    )
