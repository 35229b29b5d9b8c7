"""Delete the rows of retracted deliveries from every warehouse layer without re-reading the source CSV files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from innmart.functions.measures import MONEY_TOTAL_TYPE, or_zero, sum_money
from innmart.model.dimensions import HOTEL
from innmart.model.fields import key
from innmart.model.tables import FACT, SILVER, STAGING, FACT_WITH_LINEAGE, Table
from innmart.operators.lookup import lookup_join
from innmart.plans.fact_corrections import RESTATEMENTS
from innmart.plans.refresh import refresh
from innmart.plans.staging import RETRACTED_FILES, append_new_deliveries
from innmart.plans.upkeep import compact_table, require_caught_up
from innmart.quality.constraints import LoadValidationError
from innmart.quality.deliveries import csv_delivery_audit
from innmart.sources.landing import landed_dataset
from innmart.sources.scratch import materialize, create_scratch_warehouse
from innmart.sources.warehouse import Warehouse, new_batch_name

# Ordered downstream to upstream, so that a partial delete never leaves a booking without its source rows.
LAYERS = (FACT_WITH_LINEAGE, SILVER, STAGING)


def create_layers_with_lineage(warehouse: Warehouse) -> None:
    """Create the staging, silver and fact tables with a `file_id` lineage column, which later loads populate."""
    for table in LAYERS:
        warehouse.create_empty(replace(table, fields=(*table.fields, key("file_id"))))


def retract_deliveries(warehouse: Warehouse, files: DataFrame) -> None:
    """Delete the bookings of `files` (`file_id`, `reason`) from fact, silver and staging, atomically per table.

    The files are recorded as retracted first, so they are never reloaded and a rerun completes an interrupted
    retraction. Their logged restatements are also deleted, so a later correction cannot restore them. Remaining
    rows keep their keys, dimensions are unchanged, and tables with no matching rows are not rewritten.
    """
    if tables_without_lineage := [
        table.name
        for table in LAYERS
        if "file_id" not in warehouse.as_stored(table).columns
    ]:
        raise LoadValidationError(
            f"the bookings in {', '.join(tables_without_lineage)} do not name their files"
        )
    require_caught_up(warehouse, STAGING)
    warehouse.create_empty(RETRACTED_FILES)
    new_retractions = files.join(
        warehouse.read(RETRACTED_FILES), "file_id", "left_anti"
    )
    warehouse.append(RETRACTED_FILES, new_retractions, new_batch_name())
    retracted_ids = warehouse.read(RETRACTED_FILES).select("file_id")
    for table in filter(warehouse.exists, (RESTATEMENTS, *LAYERS)):
        if not lookup_join(
            warehouse.relation(table.name), retracted_ids, ["file_id"], "left_semi"
        ).isEmpty():
            compact_table(
                warehouse,
                table,
                lambda df: lookup_join(df, retracted_ids, ["file_id"], "left_anti"),
            )


def _compute_fact_totals(
    warehouse: Warehouse, count_alias: str, revenue_alias: str
) -> DataFrame:
    totals = (
        warehouse.relation(FACT.name)
        .groupBy("file_id", "hotel_key")
        .agg(
            count("*").alias(count_alias),
            sum_money("est_room_revenue").alias(revenue_alias),
        )
    )
    hotels = warehouse.read(HOTEL.table).selectExpr("hotel_key", "hotel_code AS hotel")
    return totals.join(hotels, "hotel_key").drop("hotel_key")


def _count_rows_by_file_and_hotel(
    warehouse: Warehouse, table: Table, name: str
) -> DataFrame:
    return (
        warehouse.relation(table.name)
        .groupBy("file_id", "hotel")
        .agg(count("*").alias(name))
    )


def retract_bad_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files, retract duplicates and files with header drift, and return before and after totals."""
    warehouse = create_scratch_warehouse(spark)
    create_layers_with_lineage(warehouse)
    with landed_dataset(spark, data_dir) as landing_dir:
        append_new_deliveries(warehouse, landing_dir)
    refresh(warehouse)
    metrics = materialize(
        _compute_fact_totals(warehouse, "rows_before", "revenue_before")
    )
    reason = when(~col("header_ok"), "header").when(
        col("copy_of").isNotNull(), "resent"
    )
    bad_files = (
        csv_delivery_audit(spark, data_dir)
        .select("file_id", reason.alias("reason"))
        .dropna()
    )
    retract_deliveries(warehouse, bad_files)

    for metrics_after in (
        _count_rows_by_file_and_hotel(warehouse, STAGING, "staged_after"),
        _count_rows_by_file_and_hotel(warehouse, SILVER, "silver_after"),
        _compute_fact_totals(warehouse, "fact_after", "revenue_after"),
    ):
        metrics = metrics.unionByName(metrics_after, allowMissingColumns=True)
    metric_columns = [
        name for name in metrics.columns if name not in ("file_id", "hotel")
    ]
    sum_exprs = (
        or_zero(F.sum(name))
        .cast(MONEY_TOTAL_TYPE if "revenue" in name else "bigint")
        .alias(name)
        for name in metric_columns
    )
    totals = metrics.groupBy("file_id", "hotel").agg(*sum_exprs)
    return totals.join(warehouse.read(RETRACTED_FILES), "file_id", "left").select(
        "file_id", "hotel", "reason", *metric_columns
    )
