"""Apply the feed of late-arriving corrections and deletes to staged bookings and their downstream aggregates."""

import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    row_number,
    trunc,
    when,
)

from innmart.functions.dates import UNKNOWN_DATE, utc_date, year_month
from innmart.functions.measures import MONEY_TOTAL_TYPE, or_zero, sum_money, sum_or_zero
from innmart.model.fields import Field
from innmart.model.tables import CORRECTED_COLUMNS, STAGING, Table
from innmart.operators.bookings import (
    with_arrival_date,
    with_revenue,
    with_total_nights,
)
from innmart.operators.frames import run_concurrently
from innmart.operators.lookup import lookup_join
from innmart.operators.numbering import with_row_number_and_lead
from innmart.operators.sizes import get_shuffle_partitions
from innmart.sources.datasets import read_corrections, read_staged
from innmart.sources.scratch import materialize, materialized, create_scratch_warehouse
from innmart.sources.warehouse import Warehouse

CORRECTED_STAGING = Table(
    "corrected_bookings", (*STAGING.fields, Field("correction_id", "bigint"))
)
UNKNOWN_BOOKINGS = Table("quarantine_unknown_bookings")
VERSION_HISTORY = Table("booking_history")
MONTHLY_REVENUE = Table(
    "monthly_revenue",
    (
        Field("hotel", "string"),
        Field("ym", "string"),
        Field("bookings_before", "bigint"),
        Field("revenue_before", MONEY_TOTAL_TYPE),
        Field("bookings_after", "bigint"),
        Field("revenue_after", MONEY_TOTAL_TYPE),
        Field("restated", "boolean"),
    ),
    folders=("ym",),
)

# A booking's corrections take effect in event-time order, regardless of when they were received.
EFFECTIVE_ORDER = ("changed_ts", "correction_id")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each booking.

    Spark keeps only the top row per booking in each task before shuffling for this window, so a booking
    with many corrections does not cause skew.
    """
    latest_first = Window.partitionBy("psa_row_id").orderBy(*map(desc, EFFECTIVE_ORDER))
    return (
        corrections.withColumn("age", row_number().over(latest_first))
        .where("age = 1")
        .drop("age")
    )


def _get_latest_values(corrections: DataFrame) -> DataFrame:
    aliased_cols = (f"{name} AS new_{name}" for name in CORRECTED_COLUMNS)
    return latest_corrections(corrections).selectExpr(
        "psa_row_id", "correction_id", "is_deleted", *aliased_cols
    )


def apply_corrections(staged_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Update staged rows with the values and `correction_id` of their latest correction, dropping deleted bookings."""
    is_unchanged = col("correction_id").isNull()
    updates = {
        name: when(is_unchanged, col(name)).otherwise(col(f"new_{name}"))
        for name in CORRECTED_COLUMNS
    }
    return (
        staged_df.drop("correction_id")
        .join(_get_latest_values(corrections), "psa_row_id", "left")
        .where(is_unchanged | ~col("is_deleted"))
        .withColumns(updates)
        .selectExpr(*CORRECTED_STAGING.columns)
    )


def merge_correction_feed(
    warehouse: Warehouse, staged_df: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Write a copy of staging with all corrections applied, and quarantine corrections with no matching booking.

    The staging table itself is left unchanged, because a later correction can restore a deleted booking.
    """
    corrected = apply_corrections(staged_df, corrections)
    orphans = lookup_join(
        corrections, staged_df.select("psa_row_id"), ["psa_row_id"], "left_anti"
    ).distinct()
    merged_df, _ = run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.replace, CORRECTED_STAGING, corrected),
            partial(warehouse.replace, UNKNOWN_BOOKINGS, orphans),
        ],
    )
    return merged_df


def build_version_history(staged_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each staged booking is version 0 and its distinct corrections are later versions."""
    changes = corrections.select(
        "psa_row_id", *EFFECTIVE_ORDER, "is_deleted", *CORRECTED_COLUMNS
    )
    matched = materialize(
        lookup_join(
            changes, staged_df.select("psa_row_id"), ["psa_row_id"], "left_semi"
        ).distinct()
    )
    later_versions = with_row_number_and_lead(
        matched,
        "psa_row_id",
        EFFECTIVE_ORDER,
        place="version",
        next_of="changed_ts",
        next_as="valid_to",
    )
    first_changes = matched.groupBy("psa_row_id").agg(
        F.min("changed_ts").alias("valid_to")
    )
    initial_versions = staged_df.select("psa_row_id", *CORRECTED_COLUMNS).join(
        first_changes, "psa_row_id", "left"
    )
    return later_versions.unionByName(
        initial_versions.withColumns({"version": lit(0), "is_deleted": lit(False)}),
        allowMissingColumns=True,
    ).select(
        "psa_row_id",
        col("version").cast("int"),
        "correction_id",
        col("changed_ts").alias("valid_from"),
        "valid_to",
        "is_deleted",
        *CORRECTED_COLUMNS,
    )


def get_versions_as_of(history_df: DataFrame, as_of_ts: datetime.datetime) -> DataFrame:
    """Return the version of each booking that was valid at `as_of_ts`, excluding bookings deleted at that time."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of_ts)
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    return history_df.where(has_started & not_expired & ~col("is_deleted"))


def compute_revenue_movements(history_df: DataFrame) -> DataFrame:
    """Return the correction count and the net change in bookings, cancellations and revenue per UTC month.

    Each version is added at `valid_from` and subtracted at `valid_to`, which avoids joining it to its predecessor.
    """
    weight = when(col("is_deleted"), 0).otherwise(col("direction"))
    return (
        with_revenue(with_total_nights(history_df))
        .selectExpr("*", "stack(2, valid_from, 1, valid_to, -1) AS (moment, direction)")
        .where("moment IS NOT NULL")
        .groupBy(trunc(utc_date("moment"), "month").alias("ym"))
        .agg(
            count_if(col("direction") == 1).alias("corrections"),
            F.sum(weight).alias("bookings_change"),
            sum_or_zero(when(col("is_canceled") == 1, weight)).alias("canceled_change"),
            sum_money(weight * col("est_room_revenue")).alias("revenue_change"),
        )
        .withColumn("ym", year_month("ym"))
    )


def _compute_monthly_totals(bookings_df: DataFrame, weight: Column) -> DataFrame:
    """Aggregate bookings and revenue by hotel and arrival month, weighting each booking by `weight`."""
    month = trunc(coalesce("arrival_date", lit(UNKNOWN_DATE)), "month")
    return (
        with_revenue(with_total_nights(with_arrival_date(bookings_df)))
        .groupBy("hotel", month.alias("ym"))
        .agg(
            F.sum(weight).alias("bookings"),
            sum_money(weight * col("est_room_revenue")).alias("revenue"),
        )
        .withColumn("ym", year_month("ym"))
    )


def _write_monthly_revenue(warehouse: Warehouse, monthly_df: DataFrame) -> DataFrame:
    warehouse.swap_partitions(
        MONTHLY_REVENUE,
        monthly_df.repartition(get_shuffle_partitions(warehouse.spark), "ym"),
    )
    return warehouse.read(MONTHLY_REVENUE)


def initialize_monthly_revenue(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Write each hotel's monthly totals from staging. The before and after values are equal until a restatement."""
    metrics = (
        f"{name} AS {name}_{suffix}"
        for suffix in ("before", "after")
        for name in ("bookings", "revenue")
    )
    return _write_monthly_revenue(
        warehouse,
        _compute_monthly_totals(staged_df, lit(1)).selectExpr(
            "*", *metrics, "false AS restated"
        ),
    )


def restate_monthly_revenue(
    warehouse: Warehouse, staged_df: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Overwrite the month partitions that contain a corrected booking, leaving all other partitions untouched.

    Only corrected bookings are aggregated: each subtracts its staged values and adds its latest ones. The resulting
    delta is applied to the original staged totals, so restating is idempotent.
    """
    cols = ", ".join(CORRECTED_COLUMNS)
    new_cols = ", ".join(f"new_{name}" for name in CORRECTED_COLUMNS)
    versions_df = staged_df.join(
        _get_latest_values(corrections), "psa_row_id"
    ).selectExpr(
        f"* EXCEPT ({cols})",
        f"stack(2, -1, {cols}, int(NOT is_deleted), {new_cols}) AS (weight, {cols})",
    )
    after_cols = {
        f"{name}_after": col(f"{name}_before") + or_zero(name)
        for name in ("bookings", "revenue")
    }
    with materialized(_compute_monthly_totals(versions_df, col("weight"))) as deltas_df:
        affected_df = lookup_join(
            warehouse.read(MONTHLY_REVENUE), deltas_df.select("ym"), ["ym"], "left_semi"
        )
        restated_df = lookup_join(
            affected_df, deltas_df, ["hotel", "ym"], null_safe=["hotel"]
        )
        return _write_monthly_revenue(
            warehouse,
            restated_df.withColumns(
                {**after_cols, "restated": col("bookings").isNotNull()}
            ),
        )


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the correction feed into a copy of the staged bookings and return the non-deleted bookings."""
    merged_df = merge_correction_feed(
        create_scratch_warehouse(spark),
        read_staged(spark, data_dir),
        read_corrections(spark, data_dir),
    )
    return merged_df.select("psa_row_id", "hotel", *CORRECTED_COLUMNS, "correction_id")


def booking_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every booking with its validity period, so past reports can be reproduced."""
    history_df = build_version_history(
        read_staged(spark, data_dir), read_corrections(spark, data_dir)
    )
    stored_df = create_scratch_warehouse(spark).replace(VERSION_HISTORY, history_df)
    return stored_df.drop("stays_in_weekend_nights", "stays_in_week_nights")


def correction_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the net effect of each month's corrections on bookings and revenue, to explain changes in past totals."""
    return compute_revenue_movements(
        build_version_history(
            read_staged(spark, data_dir), read_corrections(spark, data_dir)
        )
    )


def restate_corrected_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly revenue, restate the months affected by corrections, and return the before and after totals."""
    warehouse = create_scratch_warehouse(spark)
    staged_df = read_staged(spark, data_dir)
    initialize_monthly_revenue(warehouse, staged_df)
    return restate_monthly_revenue(
        warehouse, staged_df, read_corrections(spark, data_dir)
    )
