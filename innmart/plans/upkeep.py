"""Table maintenance for a frequently loaded warehouse: compact small files and find unused data to expire."""

import logging
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    max_by,
    regexp_replace,
)

from innmart.functions.dates import utc_date, year_month
from innmart.functions.measures import sum_money
from innmart.model.dimensions import DIMENSIONS
from innmart.model.tables import FACT, SILVER, STAGING, Table
from innmart.quality.constraints import LoadValidationError
from innmart.sources.datasets import read_mart
from innmart.sources.scratch import create_scratch_warehouse
from innmart.sources.warehouse import BATCH_COLUMN, Warehouse

log = logging.getLogger(__name__)

LAYER_TABLES = (STAGING, SILVER, *(dimension.table for dimension in DIMENSIONS), FACT)


def _find_interrupted_streams(warehouse: Warehouse) -> list[str]:
    """Return the streaming queries whose checkpoint has an uncommitted micro-batch."""

    def get_last_batch_id(stream: str, log_name: str) -> int:
        return max(
            map(
                int,
                warehouse.folders.names(
                    f"{warehouse.streams_folder}/{stream}/{log_name}"
                ),
            ),
            default=-1,
        )

    streams = warehouse.folders.names(warehouse.streams_folder)
    return [
        stream
        for stream in streams
        if get_last_batch_id(stream, "offsets") > get_last_batch_id(stream, "commits")
    ]


def _find_lagging_layers(warehouse: Warehouse) -> list[str]:
    """Return the names of downstream tables that have loaded some, but not all, staging batches."""
    staged_batches = set(warehouse.batches(STAGING))
    return [
        table.name
        for table in (SILVER, FACT)
        if set()
        < staged_batches.intersection(warehouse.batches(table))
        < staged_batches
    ]


def require_caught_up(warehouse: Warehouse, table: Table) -> None:
    """Raise if compaction would merge batches that an interrupted stream or lagging layer still needs individually."""
    if interrupted_streams := _find_interrupted_streams(warehouse):
        raise LoadValidationError(
            f"finish the current batch of {', '.join(interrupted_streams)} before compacting"
        )
    if table.name == STAGING.name and (
        lagging_layers := _find_lagging_layers(warehouse)
    ):
        raise LoadValidationError(
            f"refresh {', '.join(lagging_layers)} before compacting staging"
        )


def compact_table(
    warehouse: Warehouse,
    table: Table,
    row_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Atomically compact a table into well-sized files, preserving its layout. Its batches remain marked as loaded.

    If given, `row_filter` selects the rows to retain. File counts before and after compaction are logged.
    """
    require_caught_up(warehouse, table)
    table = warehouse.as_stored(table)
    existing = warehouse.read(table)
    retained = row_filter(existing) if row_filter else existing
    num_files_before = len(existing.inputFiles())
    compacted = warehouse.rewrite(
        table, retained if table.order else retained.hint("rebalance")
    )
    log.info(
        "%s: %d files merged into %d",
        warehouse.qualified(table.name),
        num_files_before,
        len(compacted.inputFiles()),
    )
    return compacted


def find_unused_folders(warehouse: Warehouse) -> list[str]:
    """Return the paths of previous builds and superseded table versions. Delete them only while no job is running."""
    folders, (builds_dir, current_build) = warehouse.folders, warehouse.folder.rsplit(
        "/", 1
    )
    unused = [
        f"{builds_dir}/{build}"
        for build in folders.names(builds_dir)
        if build != current_build
    ]
    for table in map(Table, folders.names(warehouse.tables_folder)):
        paths = (
            [warehouse.location(table), *warehouse.read(table).inputFiles()]
            if warehouse.exists(table)
            else []
        )
        in_use = {part for path in paths for part in unquote(path).split("/")}
        table_dir = f"{warehouse.tables_folder}/{table.name}"
        unused += [
            f"{table_dir}/{version}"
            for version in folders.names(table_dir)
            if version not in in_use
        ]
    return unused


def compact_appended_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the mart's fact rows in monthly batches except the latest, compact the table, then replay all batches."""
    warehouse = create_scratch_warehouse(spark)
    month = year_month(utc_date("load_ts"))
    batch = concat(lit("month_"), regexp_replace(month, r"\W", "_"))
    batched_fact = read_mart(spark, data_dir).fact.withColumn(BATCH_COLUMN, batch)
    (latest_batch,) = batched_fact.agg(max_by(BATCH_COLUMN, "load_ts")).first()
    warehouse.create_empty(FACT)
    warehouse.append_batches(
        FACT, batched_fact.where(col(BATCH_COLUMN) != latest_batch)
    )
    compact_table(warehouse, FACT)
    warehouse.remove_superseded(FACT)
    appended_batches = warehouse.append_batches(FACT, batched_fact)
    return (
        warehouse.read(FACT)
        .groupBy(
            month.alias("batch"),
            "hotel_key",
            (~batch.isin(appended_batches)).alias("already_loaded"),
        )
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("booking_key").alias("distinct_keys"),
            sum_money("est_room_revenue").alias("revenue"),
        )
    )
