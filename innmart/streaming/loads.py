"""Streaming ingestion of CSV files into staging and silver, and of staged bookings into the star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from innmart.model.dimensions import DIMENSIONS, NATURAL_COLUMNS
from innmart.model.tables import SILVER, STAGING
from innmart.operators.bookings import conform_bookings
from innmart.plans.facts import stored_star
from innmart.plans.increments import append_bookings, create_empty_star
from innmart.plans.staging import append_deliveries
from innmart.sources.datasets import read_export_lines, read_staged
from innmart.sources.exports import list_deliveries
from innmart.sources.scratch import materialized, create_scratch_warehouse
from innmart.sources.warehouse import Warehouse
from innmart.streaming.replay import replaying
from innmart.streaming.runner import start_streaming_job

# Process a backlog at up to 1 TB per trigger, and load files regardless of their modification time.
FILE_SOURCE_OPTIONS = {"maxBytesPerTrigger": 1 << 40, "maxFileAge": "36500d"}

# Staging columns needed to build dimension members and fact rows.
STAR_INPUT_COLUMNS = [
    name for name in STAGING.columns if name in (STAGING.key, *SILVER.columns)
]


def start_export_load(
    warehouse: Warehouse, landing_folder: str, every: str | None = None
) -> StreamingQuery:
    """Watch `landing_folder` and append each delivery to staging and silver exactly once.

    Deliveries must arrive atomically. The stream lists the incoming files; those not already loaded are parsed
    with the warehouse's CSV dialect.
    """
    warehouse.create_empty(STAGING)
    warehouse.create_empty(SILVER)

    def load_batch(files_df: DataFrame, batch: str) -> None:
        append_deliveries(warehouse, files_df, batch)
        if warehouse.has_batch(STAGING, batch):
            warehouse.append(
                SILVER, conform_bookings(warehouse.read_batch(STAGING, batch)), batch
            )

    file_stream = list_deliveries(
        warehouse.spark.readStream.options(**FILE_SOURCE_OPTIONS), landing_folder
    )
    return start_streaming_job(warehouse, "exports", file_stream, load_batch, every)


def start_star_load(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream staged bookings into the star schema, inserting new dimension members as they appear.

    Every existing foreign key in the star must already have a matching dimension member.
    """
    create_empty_star(warehouse)

    def load_batch(batch_df: DataFrame, batch: str) -> None:
        # Spark cannot prune a micro-batch's columns, so materialize it to avoid a full scan for every dimension.
        with materialized(batch_df) as bookings_df:
            append_bookings(warehouse, bookings_df, batch)

    return start_streaming_job(
        warehouse, "star", staged.select(STAR_INPUT_COLUMNS), load_batch, every
    )


def stream_exports_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay CSV deliveries through a watched directory, with restarts, and return the silver table."""
    warehouse = create_scratch_warehouse(spark)
    with replaying(spark) as replay:
        replay.run(
            partial(
                start_export_load,
                warehouse,
                replay.export_folder(read_export_lines(spark, data_dir)),
            )
        )
    return warehouse.read(SILVER)


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staged bookings into an empty star schema, with restarts, and return facts with their dimension values."""
    warehouse = create_scratch_warehouse(spark)
    with replaying(spark) as replay:
        staged = replay.stream(
            read_staged(spark, data_dir).select(STAR_INPUT_COLUMNS), "load_ts"
        )
        replay.run(partial(start_star_load, warehouse, staged))
    denormalized_df = stored_star(warehouse).resolve(*DIMENSIONS)
    return denormalized_df.select("psa_row_id", *NATURAL_COLUMNS, "est_room_revenue")
