"""Apply the correction feed to a fact table that has row-level lineage to staging (`psa_row_id`)."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from innmart.model.dimensions import BOOKING_ATTR, CUSTOMER, DATE, HOTEL, MARKET
from innmart.model.fields import Field, key
from innmart.model.tables import CORRECTED_COLUMNS, FACT, MEASURES, Table
from innmart.operators.bookings import (
    STAR_COLUMN_NAMES,
    with_revenue,
    with_total_nights,
)
from innmart.operators.lookup import split_by_bloom_filter
from innmart.operators.numbering import with_position
from innmart.operators.sizes import broadcast_if_small
from innmart.plans.corrections import latest_corrections
from innmart.plans.facts import load_traced_star, stored_star
from innmart.quality.constraints import LoadValidationError
from innmart.sources.datasets import read_corrections, read_staged
from innmart.sources.scratch import Workspace, create_scratch_warehouse
from innmart.sources.warehouse import Warehouse

# Change log of all corrected fact rows. Deleted rows are retained so that a newer correction can restore them.
RESTATEMENTS = Table("fact_restatements", order=("psa_row_id",))
MESSAGE_FIELDS = (
    key("correction_id"),
    Field("changed_ts", "timestamp"),
    Field("is_deleted", "boolean"),
)
RESTATED_COLUMNS = (
    *(STAR_COLUMN_NAMES.get(name, name) for name in CORRECTED_COLUMNS),
    "total_nights",
    "est_room_revenue",
)
CHANGED_COLUMNS = (*RESTATED_COLUMNS, *(field.name for field in MESSAGE_FIELDS))

FEED_BATCHES = 3


def correct_fact(warehouse: Warehouse, corrections: DataFrame, batch: str) -> None:
    """Update, delete or restore the fact rows referenced by the corrections, preserving their keys.

    Restated rows are appended to the change log first. The fact table is then atomically rewritten with the latest
    logged version of each affected booking, so stale or out-of-order corrections never overwrite newer ones and
    reruns are idempotent. One scan of the fact table and the log selects candidate rows with a Bloom filter, and
    only those are shuffled. A second scan copies the remaining fact rows.
    """
    table = warehouse.as_stored(FACT)
    if "psa_row_id" not in table.columns:
        raise LoadValidationError(
            f"the rows of {table.name} do not name their staged bookings"
        )
    warehouse.create_empty(
        replace(RESTATEMENTS, fields=(*table.fields, *MESSAGE_FIELDS))
    )
    fact = warehouse.read(table)
    change_log = warehouse.read(RESTATEMENTS)
    fact_and_log = fact.withColumn("in_fact", lit(True)).unionByName(
        change_log.withColumn("in_fact", lit(False)), allowMissingColumns=True
    )
    with Workspace(warehouse.spark) as work:
        changes = _get_batch_changes(warehouse, corrections, batch, work)
        candidates, non_candidates = split_by_bloom_filter(
            fact_and_log, changes, "psa_row_id"
        )
        joined = work.save(
            candidates.join(broadcast_if_small(changes), "psa_row_id", "left")
        )
        target_rows = joined.where("is_named AND (in_fact OR is_deleted)")
        restated = target_rows.withColumns(
            {name: col(f"new_{name}") for name in CHANGED_COLUMNS}
        )
        warehouse.append(
            RESTATEMENTS, restated.select(change_log.columns).distinct(), batch
        )
        batch_log = warehouse.read_batch(RESTATEMENTS, batch)
        if not batch_log.isEmpty():
            affected_ids = broadcast_if_small(batch_log.select("psa_row_id"))
            history = joined.where("is_named AND NOT in_fact").join(
                affected_ids, "psa_row_id", "left_semi"
            )
            latest = latest_corrections(
                history.select(change_log.columns).unionByName(batch_log)
            )
            active_rows = latest.where("NOT is_deleted").select(fact.columns)
            unmatched_rows = joined.where("in_fact AND is_named IS NULL").select(
                fact.columns
            )
            warehouse.rewrite(
                table,
                unmatched_rows.unionByName(active_rows),
                non_candidates.where("in_fact"),
            )


def _get_batch_changes(
    warehouse: Warehouse, corrections: DataFrame, batch: str, work: Workspace
) -> DataFrame:
    """Return the `new_*` values for each booking in the batch, reusing the logged values if it was already logged."""
    if warehouse.has_batch(RESTATEMENTS, batch):
        latest = warehouse.read_batch(RESTATEMENTS, batch)
    else:
        latest = work.save(
            with_revenue(
                with_total_nights(latest_corrections(corrections))
            ).withColumnsRenamed(STAR_COLUMN_NAMES)
        )
    return latest.selectExpr(
        "psa_row_id",
        "true AS is_named",
        *(f"{name} AS new_{name}" for name in CHANGED_COLUMNS),
    )


def apply_corrections_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a lossless star schema, apply the correction feed in batches, and return the non-deleted bookings."""
    warehouse = create_scratch_warehouse(spark)
    feed = read_corrections(spark, data_dir)
    with Workspace(spark) as work:
        assign_booking_keys = partial(
            with_position, order=["psa_row_id"], name="booking_key", store=work.save
        )
        load_traced_star(warehouse, read_staged(spark, data_dir), assign_booking_keys)
    for batch_index in range(FEED_BATCHES):
        correct_fact(
            warehouse,
            feed.where(pmod(F.hash("received_ts"), FEED_BATCHES) == batch_index),
            f"feed_{batch_index}",
        )
    star = stored_star(warehouse)
    change_log = warehouse.read(RESTATEMENTS)
    candidates, uncorrected = split_by_bloom_filter(star.fact, change_log, "psa_row_id")
    corrected = candidates.join(
        latest_corrections(change_log).select("psa_row_id", "correction_id"),
        "psa_row_id",
        "left",
    )
    dimension_columns = (
        "hotel_code",
        "full_date",
        "distribution_channel",
        "country",
        "agent",
    )
    return (
        replace(
            star,
            fact=corrected.unionByName(uncorrected, allowMissingColumns=True),
            sample_from=star.fact,
        )
        .resolve(HOTEL, DATE, MARKET, CUSTOMER, BOOKING_ATTR)
        .select(
            "psa_row_id", "booking_key", "correction_id", *dimension_columns, *MEASURES
        )
    )
