"""Streaming jobs for the correction feed, which contains duplicate, late and out-of-order messages.

Every message must be counted exactly once however late it arrives, which rules out watermarks. To avoid an
unbounded state store, the jobs keep their state in sorted Parquet tables, and each micro-batch uses range
filters to skip the row groups outside the days or booking IDs it touches.
"""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from innmart.functions.dates import micros_between, utc_date
from innmart.model.fields import LOAD_TS, Field, booking_fields, key, row_count_fields
from innmart.model.tables import CORRECTED_COLUMNS, CORRECTIONS, Table
from innmart.operators.frames import run_concurrently
from innmart.operators.lookup import lookup_join, prefilter_by_keys
from innmart.operators.ranges import build_range_filter
from innmart.plans.corrections import EFFECTIVE_ORDER, latest_corrections
from innmart.plans.upkeep import compact_table
from innmart.sources.datasets import read_corrections, read_staged
from innmart.sources.scratch import create_scratch_warehouse
from innmart.sources.warehouse import BATCH_COLUMN, Warehouse
from innmart.streaming.replay import replaying
from innmart.streaming.runner import start_streaming_job

LATENESS_THRESHOLD = datetime.timedelta(days=7)
EARLY_CORRECTION_WINDOW = datetime.timedelta(days=2)
MICROSECOND = datetime.timedelta(microseconds=1)

DAY_FIELD = Field("day", "date")

STATE_CHANGES = Table(
    "booking_state_changes", CORRECTIONS.fields, order=("psa_row_id",)
)
STATE_VIEW = "booking_state"

COUNTED_MESSAGES = Table(
    "counted_corrections", (*CORRECTIONS.fields, DAY_FIELD), order=("day",)
)
LATE_MESSAGES = Table("late_corrections", CORRECTIONS.fields)
DAILY_INCREMENTS = Table(
    "daily_correction_increments",
    (
        *booking_fields("hotel"),
        Field("change_day", "date"),
        *row_count_fields("on_time", "withdrawals", "late"),
    ),
)
DAILY_VIEW = "daily_corrections"

MATCHED_COLUMNS = ["psa_row_id", "hotel", "adr", "load_ts"]
SEEN_MESSAGES = Table("seen_corrections", COUNTED_MESSAGES.fields, order=("day",))
SEEN_BOOKINGS = Table(
    "seen_bookings",
    (key("psa_row_id"), *booking_fields("hotel", "adr"), LOAD_TS, DAY_FIELD),
    order=("day",),
)
EARLY_CORRECTIONS = Table(
    "early_corrections",
    (
        key("correction_id"),
        key("psa_row_id"),
        *booking_fields("hotel"),
        Field("is_deleted", "boolean"),
        Field("staged_adr", "decimal(10,4)"),
        Field("corrected_adr", "decimal(10,4)"),
        Field("delay_seconds", "bigint"),
    ),
)

# These tables gain a partition with every micro-batch, so they need periodic compaction.
APPENDED_TABLES = (
    COUNTED_MESSAGES,
    LATE_MESSAGES,
    DAILY_INCREMENTS,
    SEEN_MESSAGES,
    SEEN_BOOKINGS,
    EARLY_CORRECTIONS,
)


def _append_new_messages(
    warehouse: Warehouse, table: Table, messages: DataFrame, batch: str
) -> DataFrame:
    """Deduplicate messages within the batch and against the table, then append and return the new ones.

    A duplicate has the same day as its original, so only the batch's days need to be scanned.
    """
    incoming_df = messages.withColumn("day", utc_date("changed_ts"))
    existing_df = warehouse.read(table).where(build_range_filter(incoming_df, "day"))
    warehouse.append(
        table,
        incoming_df.distinct().join(existing_df, "correction_id", "left_anti"),
        batch,
    )
    return warehouse.read_batch(table, batch)


def start_state_upsert(
    warehouse: Warehouse, corrections: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest correction for each booking.

    Withdrawals are kept as tombstones, so an older message cannot restore a deleted booking.

    Upserts are merge-on-read: each micro-batch only appends its latest rows, and the `booking_state` view selects
    the latest row per booking across batches. `compact_state` removes the superseded rows.
    """
    warehouse.create_empty(STATE_CHANGES)
    order_by_sql = ", ".join(f"{name} DESC" for name in EFFECTIVE_ORDER)
    ranked_sql = f"SELECT *, row_number() OVER (PARTITION BY psa_row_id ORDER BY {order_by_sql}) AS age"
    changes_table = warehouse.qualified(STATE_CHANGES.name)
    warehouse.publish_views(
        {
            STATE_VIEW: f"SELECT * EXCEPT ({BATCH_COLUMN}, age) FROM ({ranked_sql} FROM {changes_table}) WHERE age = 1"
        }
    )

    def upsert_batch(messages: DataFrame, batch: str) -> None:
        warehouse.append(STATE_CHANGES, latest_corrections(messages), batch)

    return start_streaming_job(warehouse, STATE_VIEW, corrections, upsert_batch, every)


def compact_state(warehouse: Warehouse) -> DataFrame:
    """Compact the state table to the latest row per booking and return the result."""
    return compact_table(warehouse, STATE_CHANGES, latest_corrections)


def start_daily_counts(
    warehouse: Warehouse,
    corrections: DataFrame,
    staged: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that counts distinct messages by hotel and change date, and copies late ones to a side table.

    Each micro-batch appends its partial counts, and the `daily_corrections` view sums them.
    """
    for table in (COUNTED_MESSAGES, LATE_MESSAGES, DAILY_INCREMENTS):
        warehouse.create_empty(table)
    aggregates_sql = (
        "sum(on_time) AS on_time, sum(withdrawals) AS withdrawals, sum(late) AS late"
    )
    increments_table = warehouse.qualified(DAILY_INCREMENTS.name)
    warehouse.publish_views(
        {
            DAILY_VIEW: f"SELECT hotel, change_day, {aggregates_sql} FROM {increments_table} GROUP BY ALL"
        }
    )
    is_late = (
        micros_between("changed_ts", "received_ts") > LATENESS_THRESHOLD // MICROSECOND
    )

    def count_batch(messages: DataFrame, batch: str) -> None:
        new_messages_df = _append_new_messages(
            warehouse, COUNTED_MESSAGES, messages, batch
        )
        booking_counts_df = new_messages_df.groupBy(
            "psa_row_id", col("day").alias("change_day")
        ).agg(
            count_if(~is_late).alias("on_time"),
            count_if(~is_late & col("is_deleted")).alias("withdrawals"),
            count_if(is_late).alias("late"),
        )
        hotel_lookup_df = staged.where(
            build_range_filter(new_messages_df, "psa_row_id")
        ).select("psa_row_id", "hotel")
        hotel_counts_df = (
            booking_counts_df.join(
                prefilter_by_keys(hotel_lookup_df, new_messages_df, ["psa_row_id"]),
                "psa_row_id",
                "left",
            )
            .groupBy("hotel", "change_day")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("on_time", "withdrawals", "late")
                )
            )
        )
        outputs = (
            (LATE_MESSAGES, new_messages_df.where(is_late)),
            (DAILY_INCREMENTS, hotel_counts_df),
        )
        run_concurrently(
            warehouse.spark,
            (partial(warehouse.append, table, df, batch) for table, df in outputs),
        )

    return start_streaming_job(warehouse, DAILY_VIEW, corrections, count_batch, every)


def find_early_corrections(messages: DataFrame, bookings_df: DataFrame) -> DataFrame:
    """Return the corrections made within `EARLY_CORRECTION_WINDOW` after their booking was loaded."""
    booking_lookup_df = bookings_df.select(
        "psa_row_id", "hotel", "load_ts", col("adr").alias("staged_adr")
    )
    return (
        lookup_join(messages, booking_lookup_df, ["psa_row_id"], "inner")
        .withColumn("delay", micros_between("load_ts", "changed_ts"))
        .where(col("delay").between(0, EARLY_CORRECTION_WINDOW // MICROSECOND))
        .withColumns(
            {"corrected_adr": col("adr"), "delay_seconds": expr("delay DIV 1000000")}
        )
        .select(EARLY_CORRECTIONS.columns)
    )


def start_early_matching(
    warehouse: Warehouse,
    staged: DataFrame,
    corrections: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream-stream join of bookings and corrections. Each match is appended when its second side arrives."""
    for table in (SEEN_MESSAGES, SEEN_BOOKINGS, EARLY_CORRECTIONS):
        warehouse.create_empty(table)

    def join_batch(batch_df: DataFrame, batch: str) -> None:
        bookings_df = batch_df.where("correction_id IS NULL").withColumn(
            "day", utc_date("load_ts")
        )
        messages_df = batch_df.where("correction_id IS NOT NULL").select(
            CORRECTIONS.columns
        )
        _, new_messages_df = run_concurrently(
            warehouse.spark,
            [
                partial(warehouse.append, SEEN_BOOKINGS, bookings_df, batch),
                partial(
                    _append_new_messages, warehouse, SEEN_MESSAGES, messages_df, batch
                ),
            ],
        )
        new_bookings_df = warehouse.read_batch(SEEN_BOOKINGS, batch)
        window_days = EARLY_CORRECTION_WINDOW.days
        candidate_bookings_df = warehouse.read(SEEN_BOOKINGS).where(
            build_range_filter(new_messages_df, "day", before=window_days)
        )
        prior_messages_df = warehouse.relation(SEEN_MESSAGES.name).where(
            col(BATCH_COLUMN) != batch
        )
        candidate_messages_df = prior_messages_df.where(
            build_range_filter(new_bookings_df, "day", after=window_days)
        )
        matches_df = find_early_corrections(
            new_messages_df, candidate_bookings_df
        ).unionByName(find_early_corrections(candidate_messages_df, new_bookings_df))
        warehouse.append(EARLY_CORRECTIONS, matches_df, batch)

    combined_stream = staged.select(MATCHED_COLUMNS).unionByName(
        corrections, allowMissingColumns=True
    )
    return start_streaming_job(
        warehouse, EARLY_CORRECTIONS.name, combined_stream, join_batch, every
    )


def stream_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay corrections as a stream, with restarts, and return the current state of each corrected booking."""
    warehouse = create_scratch_warehouse(spark)
    with replaying(spark) as replay:
        corrections = replay.stream(read_corrections(spark, data_dir), "received_ts")
        replay.run(partial(start_state_upsert, warehouse, corrections))
    state_df = compact_state(warehouse)
    return state_df.select(
        "psa_row_id", "correction_id", "changed_ts", "is_deleted", *CORRECTED_COLUMNS
    )


def stream_daily_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay corrections as a stream, with restarts, and return on-time and late counts per hotel and day."""
    warehouse = create_scratch_warehouse(spark)
    with replaying(spark) as replay:
        corrections = replay.stream(read_corrections(spark, data_dir), "received_ts")
        replay.run(
            partial(
                start_daily_counts, warehouse, corrections, read_staged(spark, data_dir)
            )
        )
    return warehouse.relation(DAILY_VIEW)


def stream_early_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bookings and corrections, with restarts, and return corrections made within two days of loading."""
    warehouse = create_scratch_warehouse(spark)
    with replaying(spark) as replay:
        staged = replay.stream(
            read_staged(spark, data_dir).select(MATCHED_COLUMNS), "load_ts"
        )
        corrections = replay.stream(read_corrections(spark, data_dir), "received_ts")
        replay.run(partial(start_early_matching, warehouse, staged, corrections))
    return warehouse.read(EARLY_CORRECTIONS)
