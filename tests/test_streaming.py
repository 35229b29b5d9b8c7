"""Tests that streaming jobs match their batch results on out-of-order input, even after a micro-batch is interrupted."""

import os
import random
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest

from innmart.cli import main
from innmart.expected_sql import expected_sql
from innmart.model.tables import CORRECTIONS, SILVER, STAGING
from innmart.operators.ranges import build_range_filter
from innmart.plans.upkeep import compact_table
from innmart.quality.constraints import LoadValidationError
from innmart.sources.datasets import MART_FACT, STAGED_BOOKINGS, read_mart, read_staged
from innmart.sources.scratch import materialize
from innmart.streaming import corrections, loads, monitors
from tests.compare import (
    assert_same_rows,
    collect_column,
    collect_row_counts,
    count_scanned_rows,
    run_duckdb,
)
from tests.made_up import (
    to_arrow_table,
    make_correction,
    make_csv_line,
    make_edge_case_tables,
    staged,
    write_csv,
    write_dataset,
)

TABLES = make_edge_case_tables(seed=1)
BATCHES = 3


@pytest.fixture(scope="module")
def dataset(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), TABLES)


@pytest.fixture
def stream(spark, warehouse, tmp_path, stop_before):
    """Return a runner that streams tables to a job in randomly ordered batches.

    The runner injects a failure into the second batch just before the given write.
    """

    def run_stream(start_query, tables, write_method, failing_table):
        sources = []
        for table in tables:
            (tmp_path / table.name).mkdir()
            sources.append(
                spark.readStream.schema(table.schema).parquet(
                    str(tmp_path / table.name)
                )
            )
        for batch in range(BATCHES):
            for table in tables:
                rows = random.Random(0).sample(TABLES[table], len(TABLES[table]))[
                    batch::BATCHES
                ]
                pq.write_table(
                    to_arrow_table(table, rows),
                    tmp_path / table.name / f"{batch}.parquet",
                )
            with (
                stop_before(warehouse, write_method, failing_table)
                if batch == 1
                else nullcontext()
            ):
                start_query(warehouse, *sources).awaitTermination()

    return run_stream


def assert_matches_batch_query(result_df, query, dataset):
    expected = run_duckdb(expected_sql(query), dataset)
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)


def test_files_load_into_staging_and_silver_exactly_once_regardless_of_age(
    warehouse, tmp_path, stop_before
):
    for batch in range(BATCHES):
        write_csv(
            tmp_path,
            make_csv_line(lead_time=batch),
            make_csv_line(lead_time=batch),
            name=f"{batch}.csv",
        )
        os.utime(tmp_path / f"{batch}.csv", (10**9 // (batch + 1),) * 2)
        with stop_before(warehouse, "append", SILVER) if batch == 1 else nullcontext():
            loads.start_export_load(warehouse, str(tmp_path)).awaitTermination()
    for table in (STAGING, SILVER):
        assert collect_column(warehouse.read(table), "lead_time", table.key) == [
            0,
            0,
            1,
            1,
            2,
            2,
        ]
        assert len(collect_row_counts(warehouse.read(table), table.key)) == 6
    assert collect_row_counts(warehouse.read(SILVER), "load_ts") == collect_row_counts(
        warehouse.read(STAGING), "load_ts"
    )


def test_interrupted_batch_blocks_compaction_until_completed(
    warehouse, tmp_path, stop_before
):
    source_dir = write_csv(tmp_path, make_csv_line())
    with stop_before(warehouse, "append", SILVER):
        loads.start_export_load(warehouse, source_dir).awaitTermination()
    with pytest.raises(LoadValidationError, match="exports"):
        compact_table(warehouse, STAGING)
    loads.start_export_load(warehouse, source_dir).awaitTermination()
    assert (
        compact_table(warehouse, STAGING).count()
        == compact_table(warehouse, SILVER).count()
        == 1
    )


def test_kpi_monitor_matches_batch_query(spark, stream, warehouse, dataset):
    members = read_mart(spark, dataset).members
    stream(
        lambda *args: monitors.start_kpi_monitor(*args, members),
        [MART_FACT],
        "replace",
        monitors.LIVE_KPIS,
    )
    assert_matches_batch_query(
        warehouse.read(monitors.LIVE_KPIS), monitors.stream_resort_kpis, dataset
    )


def test_load_quality_monitor_matches_batch_query(stream, warehouse, dataset):
    stream(
        monitors.start_load_monitor, [STAGED_BOOKINGS], "replace", monitors.LOAD_QUALITY
    )
    assert_matches_batch_query(
        warehouse.read(monitors.LOAD_QUALITY), monitors.stream_load_quality, dataset
    )


def test_upserts_match_batch_query_before_and_after_compaction(
    stream, warehouse, dataset
):
    stream(
        corrections.start_state_upsert,
        [CORRECTIONS],
        "append",
        corrections.STATE_CHANGES,
    )
    assert_matches_batch_query(
        warehouse.relation(corrections.STATE_VIEW),
        corrections.stream_upsert_corrections,
        dataset,
    )
    assert_matches_batch_query(
        corrections.compact_state(warehouse),
        corrections.stream_upsert_corrections,
        dataset,
    )


def test_state_upsert_writes_only_changed_rows(spark, warehouse, tmp_path):
    feed_df = spark.readStream.schema(CORRECTIONS.schema).parquet(str(tmp_path))
    files = []
    for size in (5_000, 10):
        messages = (make_correction(10_000 // size * 1_000 + n, n) for n in range(size))
        pq.write_table(
            to_arrow_table(CORRECTIONS, messages), tmp_path / f"{size}.parquet"
        )
        corrections.start_state_upsert(warehouse, feed_df).awaitTermination()
        files.append(set(warehouse.read(corrections.STATE_CHANGES).inputFiles()))
    assert (
        files[0] < files[1] and spark.read.parquet(*files[1] - files[0]).count() == 10
    )
    assert warehouse.relation(corrections.STATE_VIEW).count() == 5_000


def test_range_filter_scans_only_a_narrow_range_around_an_outlier(spark):
    day_expr = "date_add(DATE '2021-01-01', int(id)) AS day"
    stored_df = materialize(
        spark.range(60, numPartitions=60).selectExpr("id", day_expr)
    )
    batch_df = spark.createDataFrame([(3,), (50,), (51,), (None,)], "id long")
    assert (
        count_scanned_rows(
            stored_df.where(
                build_range_filter(batch_df.selectExpr(day_expr), "day", before=2)
            )
        )
        == 3 + 4
    )
    assert (
        count_scanned_rows(
            stored_df.where(build_range_filter(batch_df.replace(51, 5 * 10**9), "id"))
        )
        == 2
    )
    assert stored_df.where(build_range_filter(batch_df.limit(0), "id")).isEmpty()


def test_range_filter_has_no_false_negatives_for_sparse_values(spark):
    batch_df = spark.range(20_000).selectExpr("xxhash64(id) DIV 4 AS id")
    assert batch_df.where(build_range_filter(batch_df, "id")).count() == 20_000


def test_daily_counts_match_batch_query_and_record_late_messages_once(
    spark, stream, warehouse, dataset
):
    bookings_df = read_staged(spark, dataset)
    stream(
        lambda *args: corrections.start_daily_counts(*args, bookings_df),
        [CORRECTIONS],
        "append",
        corrections.DAILY_INCREMENTS,
    )
    assert_matches_batch_query(
        warehouse.relation(corrections.DAILY_VIEW),
        corrections.stream_daily_corrections,
        dataset,
    )
    late_messages = (
        m
        for m in TABLES[CORRECTIONS]
        if m["received_ts"] - m["changed_ts"] > corrections.LATENESS_THRESHOLD
    )
    assert collect_row_counts(
        warehouse.read(corrections.LATE_MESSAGES), "correction_id"
    ) == {(m["correction_id"],): 1 for m in late_messages}


def test_message_redelivered_after_tidy_command_is_deduplicated(
    spark, warehouse, tmp_path
):
    feed_df = spark.readStream.schema(CORRECTIONS.schema).parquet(str(tmp_path))
    for batch, message in enumerate(
        [make_correction(1, 1), make_correction(2, 1), make_correction(2, 1)]
    ):
        main(["tidy", warehouse.database, "--root", warehouse.folders.root])
        pq.write_table(
            to_arrow_table(CORRECTIONS, [message]), tmp_path / f"{batch}.parquet"
        )
        corrections.start_daily_counts(
            warehouse, feed_df, staged(spark, {})
        ).awaitTermination()
    assert collect_row_counts(
        warehouse.relation(corrections.DAILY_VIEW), "hotel", "on_time"
    ) == {("Resort Hotel", 2): 1}


def test_early_corrections_match_batch_query_regardless_of_arrival_order(
    stream, warehouse, dataset
):
    stream(
        corrections.start_early_matching,
        [STAGED_BOOKINGS, CORRECTIONS],
        "append",
        corrections.EARLY_CORRECTIONS,
    )
    assert_matches_batch_query(
        warehouse.read(corrections.EARLY_CORRECTIONS),
        corrections.stream_early_corrections,
        dataset,
    )
