"""Incrementally load batches of staged bookings into an existing star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, year

from innmart.functions.measures import sum_money
from innmart.model.dimensions import BOOKING_ATTR, DATE, DIMENSIONS, HOTEL
from innmart.model.rules import LOSSLESS_RULES
from innmart.model.tables import FACT, FACT_WITH_LINEAGE
from innmart.operators.bookings import conform_bookings, to_star_columns
from innmart.operators.frames import run_concurrently
from innmart.operators.members import (
    attach_dimension_keys,
    deduplicate_members,
    count_bookings_by_member,
)
from innmart.operators.sizes import repartition_small_scan
from innmart.operators.star import Star
from innmart.plans.dimensions import import_dimension, insert_missing_members
from innmart.plans.facts import stored_star
from innmart.sources.datasets import read_mart, read_staged
from innmart.sources.scratch import Workspace, create_scratch_warehouse
from innmart.sources.warehouse import Warehouse


def import_star(warehouse: Warehouse, star: Star) -> None:
    """Copy a star schema into the warehouse as a base for incremental loads, preserving its keys."""
    fact = star.fact.withColumn("psa_row_id", lit(None))
    import_tasks = [
        partial(import_dimension, warehouse, dimension, members)
        for dimension, members in star.members.items()
    ]
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.replace, FACT_WITH_LINEAGE, fact), *import_tasks],
    )


def create_empty_star(warehouse: Warehouse) -> None:
    """Create the dimension and fact tables if they do not exist."""
    for table in (*(dimension.table for dimension in DIMENSIONS), FACT_WITH_LINEAGE):
        warehouse.create_empty(table)


def append_bookings(warehouse: Warehouse, staged: DataFrame, batch: str) -> None:
    """Insert missing dimension members, then append one fact row per staged booking. Idempotent per `batch`.

    New surrogate keys start above the largest foreign key in the fact table, so an orphaned key cannot
    accidentally match a new member. The fact batch is written last and acts as the commit marker: if the load
    fails before then, a rerun completes it.
    """
    if warehouse.has_batch(FACT, batch):
        return
    max_keys = warehouse.largest_keys(FACT)
    bookings = to_star_columns(conform_bookings(staged))
    with Workspace(warehouse.spark) as work:
        member_counts = count_bookings_by_member(bookings, work.save)
        insert_tasks = (
            partial(
                insert_missing_members,
                warehouse,
                dim,
                member_counts.get(dim, bookings),
                max_keys[dim.fact_key],
            )
            for dim in DIMENSIONS
        )
        batch_members = run_concurrently(warehouse.spark, insert_tasks)
        unique_members = {
            dim: deduplicate_members(members, dim, LOSSLESS_RULES)
            for dim, members in zip(DIMENSIONS, batch_members)
        }
        warehouse.append(
            FACT,
            attach_dimension_keys(
                repartition_small_scan(bookings), unique_members, LOSSLESS_RULES
            ),
            batch,
        )


def append_bookings_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same staged batch twice into a mart copy; aggregate old and new rows by hotel, year and deposit type."""
    warehouse = create_scratch_warehouse(spark)
    import_star(warehouse, read_mart(spark, data_dir))
    for _ in range(2):
        append_bookings(warehouse, read_staged(spark, data_dir), "staged")
    return (
        stored_star(warehouse)
        .resolve(HOTEL, DATE, BOOKING_ATTR, how="left")
        .groupBy("hotel_code", year("full_date").alias("year"), "deposit_type")
        .agg(
            count_if(col("psa_row_id").isNull()).alias("old_rows"),
            count("psa_row_id").alias("new_rows"),
            sum_money("est_room_revenue").alias("revenue"),
        )
    )
