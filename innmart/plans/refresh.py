"""Incrementally refresh the silver layer, star schema and dashboard views from staging."""

from pyspark.sql import DataFrame, SparkSession

from innmart.model.tables import FACT, SILVER, STAGING
from innmart.operators.bookings import conform_bookings
from innmart.operators.spellings import further_spellings, respell
from innmart.plans.dimensions import SPELLINGS
from innmart.plans.increments import append_bookings, create_empty_star, import_star
from innmart.plans.staging import append_new_deliveries
from innmart.reports.dashboard import Dashboard, stack_kpis
from innmart.sources.datasets import read_mart
from innmart.sources.landing import landed_dataset
from innmart.sources.scratch import create_scratch_warehouse
from innmart.sources.warehouse import Warehouse


def refresh(warehouse: Warehouse) -> int:
    """Load staged batches missing from the fact table into silver and the star schema; return the batch count.

    The refresh is append-only. Every new booking is loaded exactly once, even if the star schema was built with
    the classic rules. If a spelling map exists, new variants resolve to the existing canonical member.
    Missing tables are created, and the views are republished to account for the current dimension sizes.
    """
    warehouse.create_empty(SILVER)
    create_empty_star(warehouse)
    pending_batches = sorted(
        set(warehouse.batches(STAGING)) - set(warehouse.batches(FACT))
    )
    for batch in pending_batches:
        staged = warehouse.read_batch(STAGING, batch)
        warehouse.append(SILVER, conform_bookings(staged), batch)
        if warehouse.exists(SPELLINGS):
            warehouse.append(
                SPELLINGS, further_spellings(staged, warehouse.read(SPELLINGS)), batch
            )
            staged = respell(staged, warehouse.read(SPELLINGS))
        append_bookings(warehouse, staged, batch)
    Dashboard.of(warehouse).publish(warehouse)
    return len(pending_batches)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files through every layer of a mart copy and return the three published KPI views."""
    warehouse = create_scratch_warehouse(spark)
    import_star(warehouse, read_mart(spark, data_dir))
    with landed_dataset(spark, data_dir) as landing_dir:
        append_new_deliveries(warehouse, landing_dir)
    refresh(warehouse)
    return stack_kpis(warehouse.relation)
