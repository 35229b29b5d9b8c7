"""Tests for the maintenance jobs that extend, reload, repair and correct stored tables."""

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_name, lit, spark_partition_id

from innmart.model.dimensions import BOOKING_ATTR, DATE, DIMENSIONS
from innmart.model.rules import CLASSIC_RULES
from innmart.model.tables import CORRECTED_COLUMNS, CORRECTIONS, FACT, FACT_WITH_LINEAGE
from innmart.operators import sizes
from innmart.operators.bookings import conform_bookings, to_star_columns
from innmart.operators.members import extract_natural_keys
from innmart.operators.star import Star
from innmart.plans.corrections import (
    MONTHLY_REVENUE,
    UNKNOWN_BOOKINGS,
    apply_corrections,
    merge_correction_feed,
    restate_monthly_revenue,
    initialize_monthly_revenue,
    build_version_history,
    get_versions_as_of,
)
from innmart.plans.fact_corrections import RESTATEMENTS, correct_fact
from innmart.plans.publishing import export_wide_table, reload_fact, get_valid_bookings
from innmart.plans.repairs import remap_fact_keys
from innmart.quality.constraints import LoadValidationError
from innmart.sources.datasets import read_corrections, read_mart, read_staged
from innmart.sources.scratch import materialize
from tests.compare import get_executed_plan, collect_row_counts
from tests.made_up import (
    HOUR,
    MIDNIGHT,
    make_correction,
    make_df,
    make_edge_case_tables,
    staged,
    write_dataset,
)


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def mart(spark, odd):
    return read_mart(spark, odd)


def collect_star_rows(star):
    return [collect_row_counts(df) for df in (star.fact, *star.members.values())]


def test_unknown_date_appears_once_in_date_dimension(spark):
    arrival = {
        "arrival_date_year": 1900,
        "arrival_date_month": "January",
        "arrival_date_day_of_month": 1,
    }
    dates_df = extract_natural_keys(
        to_star_columns(conform_bookings(staged(spark, arrival))), DATE, CLASSIC_RULES
    )
    assert collect_row_counts(dates_df) == {(datetime.date(1900, 1, 1),): 1}


def test_key_remapping_shuffles_fact_only_for_large_key_maps(spark, mart, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    map_sizes = {
        dimension: 300_000 if dimension == BOOKING_ATTR else 3
        for dimension in DIMENSIONS
    }
    key_exprs = ("xxhash64(id) AS retired_key", "id AS surviving_key")
    key_maps = {
        dimension: materialize(spark.range(size).selectExpr(*key_exprs))
        for dimension, size in map_sizes.items()
    }
    plan = get_executed_plan(remap_fact_keys(mart.fact, key_maps))
    assert (
        plan.count("BroadcastHashJoin") == 4
        and plan.count("Exchange hashpartitioning") == 2
    )


def test_corrections_skip_null_ids_deduplicate_and_resume_batch_from_log(
    spark, warehouse, mart, stop_before
):
    def apply_batch(batch_id, *messages):
        correct_fact(warehouse, make_df(spark, CORRECTIONS, messages), batch_id)
        return collect_row_counts(
            warehouse.read(FACT_WITH_LINEAGE), "psa_row_id", "total_nights"
        )

    ids_df = spark.sql(
        "SELECT explode(array(NULL, NULL, 1L, 1L, 2L, 2L)) AS psa_row_id, 1 AS total_nights"
    )
    rows_before = collect_row_counts(ids_df)
    warehouse.replace(
        FACT_WITH_LINEAGE, ids_df.crossJoin(mart.fact.drop("total_nights").limit(1))
    )
    assert apply_batch("empty") == rows_before
    with stop_before(warehouse, "rewrite", FACT):
        apply_batch(
            "a",
            *[make_correction(1, 1, stays_in_week_nights=3)] * 2,
            make_correction(2, None, is_deleted=True),
        )
    assert apply_batch("a", make_correction(3, 2, is_deleted=True)) == {
        (None, 1): 2,
        (1, 3): 1,
        (2, 1): 2,
    }
    assert collect_row_counts(
        warehouse.read(RESTATEMENTS), "psa_row_id", "correction_id"
    ) == {(1, 1): 1}


def test_reload_with_key_violations_is_not_published(warehouse, mart):
    valid_df = get_valid_bookings(mart)
    published_rows = collect_row_counts(reload_fact(warehouse, valid_df, mart.members))
    with pytest.raises(LoadValidationError, match="values of booking_key"):
        reload_fact(warehouse, valid_df.union(valid_df), mart.members)
    with pytest.raises(LoadValidationError, match="no member for market_key"):
        reload_fact(
            warehouse, valid_df.withColumn("market_key", lit(10**9)), mart.members
        )
    assert collect_row_counts(warehouse.read(FACT)) == published_rows


def test_export_is_partitioned_by_year_and_overwrites_previous_export(warehouse, mart):
    export_wide_table(warehouse, mart)
    export_df = export_wide_table(warehouse, mart.dated())
    years = {
        path.split("arrival_year=")[1].split("/")[0] for path in export_df.inputFiles()
    }
    assert years == {"2021", "2022", "2023", "__HIVE_DEFAULT_PARTITION__"}


def test_export_limits_rows_per_task_despite_few_shuffle_partitions(
    spark, warehouse, mart, configure, monkeypatch
):
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 200, raising=False)
    configure("spark.sql.shuffle.partitions", 2)
    keys_df = spark.range(4_400).selectExpr("id % 4000 AS booking_key")
    star = Star(
        materialize(keys_df.crossJoin(mart.fact.drop("booking_key").limit(1))),
        mart.members,
    )
    deduplicated_by_task = (
        star.without_copies()
        .fact.select(spark_partition_id().alias("task"))
        .groupBy("task")
    )
    exported_by_file = (
        export_wide_table(warehouse, star)
        .select(input_file_name().alias("file"))
        .groupBy("file")
    )
    for grouped in (deduplicated_by_task, exported_by_file):
        counts = [row["count"] for row in grouped.count().collect()]
        assert sum(counts) == 4_000 and max(counts) <= 400


def test_feed_merge_is_idempotent_and_stores_unmatched_corrections(
    spark, warehouse, odd
):
    bookings_df = read_staged(spark, odd)
    feed_df = read_corrections(spark, odd)
    merged_df = merge_correction_feed(warehouse, bookings_df, feed_df)
    first_merge_rows = collect_row_counts(merged_df)
    unmatched_df = feed_df.join(bookings_df, "psa_row_id", "left_anti").distinct()
    assert collect_row_counts(
        warehouse.read(UNKNOWN_BOOKINGS), "correction_id"
    ) == collect_row_counts(unmatched_df, "correction_id")
    assert (
        collect_row_counts(merge_correction_feed(warehouse, merged_df, feed_df))
        == first_merge_rows
    )


def test_version_history_reproduces_point_in_time_snapshots(spark, odd):
    bookings_df = read_staged(spark, odd)
    feed_df = read_corrections(spark, odd)
    history_df = build_version_history(bookings_df, feed_df)
    columns = ("psa_row_id", "correction_id", *CORRECTED_COLUMNS)
    for as_of_ts in (MIDNIGHT - HOUR, MIDNIGHT + 48 * HOUR, MIDNIGHT + 999 * HOUR):
        expected_df = apply_corrections(
            bookings_df, feed_df.where(col("changed_ts") <= as_of_ts)
        )
        assert collect_row_counts(
            get_versions_as_of(history_df, as_of_ts), *columns
        ) == collect_row_counts(expected_df, *columns)


def test_only_corrected_month_partitions_are_rewritten(spark, warehouse):
    bookings_df = staged(spark, {}, {"arrival_date_month": "May"})
    files_before = set(initialize_monthly_revenue(warehouse, bookings_df).inputFiles())
    feed_df = make_df(
        spark,
        CORRECTIONS,
        [make_correction(1, 1, is_deleted=True), make_correction(2, 99)],
    )
    for _ in range(2):
        restate_monthly_revenue(warehouse, bookings_df, feed_df)
    restated_df = warehouse.read(MONTHLY_REVENUE)
    assert [
        "ym=2023-05" in path for path in files_before & set(restated_df.inputFiles())
    ] == [True]
    assert set(
        collect_row_counts(restated_df, "ym", "bookings_after", "revenue_after")
    ) == {("2023-05", 1, 100), ("2023-07", 0, 0)}
