"""Streaming aggregations that maintain running metrics in small warehouse tables.

The state is one row of exact totals per label or day, so no watermark is needed and late data is never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from innmart.functions.dates import utc_date
from innmart.model.dimensions import HOTEL
from innmart.model.fields import Field, row_count_fields
from innmart.model.rules import CLASSIC_REQUIRED_COLUMNS
from innmart.model.tables import Table
from innmart.operators.star import Members, Star
from innmart.quality.profiles import missing_value_counts
from innmart.quality.reconciliation import is_dropped
from innmart.reports.dashboard import RESORT
from innmart.reports.kpis import compute_kpis_by_hotel
from innmart.sources.datasets import read_mart, read_staged
from innmart.sources.scratch import create_scratch_warehouse
from innmart.sources.warehouse import Warehouse
from innmart.streaming.replay import replaying
from innmart.streaming.runner import start_streaming_job

LIVE_KPIS = Table(
    "live_kpis",
    (
        Field("kpi", "string"),
        Field("label", "string"),
        Field("kpi_value", "decimal(18,2)"),
        *row_count_fields("bookings"),
    ),
)
LOAD_QUALITY = Table(
    "daily_load_quality",
    (
        Field("load_day", "date"),
        *row_count_fields(
            "psa_rows", "null_children", "null_agent", "null_company", "unloadable"
        ),
    ),
)


def daily_load_quality(staged: DataFrame) -> DataFrame:
    """Compute data quality metrics per UTC load date, including the count of rows the classic lookups would drop."""
    unloadable_count = count_if(is_dropped()).alias("unloadable")
    return staged.groupBy(utc_date("load_ts").alias("load_day")).agg(
        *missing_value_counts(), unloadable_count
    )


def _start_snapshot_stream(
    warehouse: Warehouse, table: Table, metrics_df: DataFrame, every: str | None
) -> StreamingQuery:
    warehouse.create_empty(table)
    return start_streaming_job(
        warehouse,
        table.name,
        metrics_df,
        lambda df, _: warehouse.replace(table, df),
        every,
        "complete",
    )


def start_kpi_monitor(
    warehouse: Warehouse,
    fact: DataFrame,
    members: Members,
    hotel: str = RESORT,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that refreshes one hotel's KPI table after each micro-batch of fact rows."""
    filtered_members = {
        **members,
        HOTEL: members[HOTEL].where(col("hotel_code") == hotel),
    }
    return _start_snapshot_stream(
        warehouse, LIVE_KPIS, compute_kpis_by_hotel(Star(fact, filtered_members)), every
    )


def start_load_monitor(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that refreshes the daily data quality table after each micro-batch of staged bookings."""
    return _start_snapshot_stream(
        warehouse, LOAD_QUALITY, daily_load_quality(staged), every
    )


def stream_resort_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the mart's fact rows as a stream, with restarts, and return the resort's final KPI table."""
    warehouse = create_scratch_warehouse(spark)
    mart = read_mart(spark, data_dir)
    with replaying(spark) as replay:
        replay.run(
            partial(
                start_kpi_monitor,
                warehouse,
                replay.stream(mart.fact, "load_ts"),
                mart.members,
            )
        )
    return warehouse.read(LIVE_KPIS)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staged bookings as a stream, with restarts, and return data quality metrics per load date."""
    warehouse = create_scratch_warehouse(spark)
    staged_df = read_staged(spark, data_dir).select(
        "load_ts", "children", "agent", "company", *CLASSIC_REQUIRED_COLUMNS
    )
    with replaying(spark) as replay:
        replay.run(
            partial(start_load_monitor, warehouse, replay.stream(staged_df, "load_ts"))
        )
    return warehouse.read(LOAD_QUALITY)
