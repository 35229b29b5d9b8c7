"""Tests that table writes are atomic and that data written by earlier runs is not deleted."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from innmart.model.fields import LOAD_TS, Field, key
from innmart.model.tables import FACT, Table
from innmart.plans.upkeep import compact_table, find_unused_folders
from innmart.reports.drill_through import get_bookings_by_key
from innmart.sources.datasets import read_mart
from innmart.sources.folders import ManagedFileSystem
from innmart.sources.scratch import (
    SHUFFLE_CLEANUP_CONF,
    Workspace,
    materialize,
    materialized,
    new_scratch_database_name,
    get_scratch_root,
)
from innmart.sources.warehouse import Warehouse
from tests.compare import (
    collect_column,
    get_executed_plan,
    collect_row_counts,
    count_scanned_rows,
)

NUMBERS = Table(
    "numbers", (key("row_key"), Field("id", "bigint"), LOAD_TS), key="row_key"
)


def get_input_files(df) -> set[Path]:
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def test_failed_write_leaves_table_unchanged_and_no_orphan_files(spark, warehouse):
    (first_file,) = get_input_files(
        warehouse.replace(NUMBERS, spark.range(3, numPartitions=1))
    )
    failing_df = spark.range(100, numPartitions=1).selectExpr(
        "IF(id = 99, raise_error('poison'), id) AS id"
    )
    for write in (
        warehouse.replace,
        lambda table, df: warehouse.append(table, df, "more"),
    ):
        with pytest.raises(Exception, match="poison"):
            write(NUMBERS, failing_df)
    assert warehouse.read(NUMBERS).count() == 3
    assert list(first_file.parents[2].iterdir()) == [first_file.parents[1]]


def test_table_can_be_overwritten_by_a_query_that_reads_it(spark, warehouse):
    versions = [warehouse.replace(NUMBERS, spark.range(3))]
    for _ in range(2):
        versions.append(
            warehouse.replace(
                NUMBERS, warehouse.read(NUMBERS).selectExpr("id * 2 AS id")
            )
        )
    assert collect_column(versions[-1], "id", "id") == [0, 4, 8]
    assert (
        len(warehouse.folders.names(warehouse.location(NUMBERS).rpartition("/")[0]))
        == 2
    )


def test_append_is_idempotent_per_batch_and_assigns_increasing_surrogate_keys(
    spark, warehouse
):
    warehouse.create_empty(NUMBERS)
    for batch_id, df in (
        ("a", spark.range(20)),
        ("none", spark.range(0)),
        ("b", spark.range(20, 40)),
        ("a", spark.range(9)),
    ):
        warehouse.append(NUMBERS, df, batch_id)
    assert collect_column(warehouse.read(NUMBERS), "id", "row_key") == list(range(40))
    assert (
        len(collect_row_counts(warehouse.read(NUMBERS).where("row_key > 0"), "row_key"))
        == 40
    )
    assert warehouse.batches(NUMBERS) == ["a", "b", "none"]


def test_new_surrogate_keys_exceed_existing_keys_regardless_of_column_order(
    spark, warehouse
):
    table = Table("key_last", (Field("id", "bigint"), key("row_key")), key="row_key")
    warehouse.replace(table, spark.range(3).selectExpr("id", "id + 1000 AS row_key"))
    warehouse.append(table, spark.range(1, numPartitions=1), "more")
    assert warehouse.read_batch(table, "more").first().row_key == 1003


def test_compaction_merges_files_and_preserves_batch_ids(spark, warehouse):
    warehouse.create_empty(NUMBERS)
    for batch_id in ("a", "b"):
        warehouse.append(NUMBERS, spark.range(20), batch_id)
    rows_before = collect_row_counts(warehouse.read(NUMBERS))
    superseded_location = warehouse.location(NUMBERS)
    assert len(get_input_files(compact_table(warehouse, NUMBERS))) == 1
    warehouse.append(NUMBERS, spark.range(20), "a")
    assert collect_row_counts(warehouse.read(NUMBERS)) == rows_before
    assert warehouse.batches(NUMBERS) == ["a", "b"]
    assert find_unused_folders(warehouse) == [superseded_location]


def test_multi_batch_append_is_idempotent_and_superseded_files_can_be_deleted(
    spark, warehouse
):
    df = spark.range(6).withColumn("load_batch", expr("concat('part_', id % 3)"))
    warehouse.create_empty(NUMBERS)
    assert warehouse.append_batches(NUMBERS, df.where("id % 3 < 2")) == [
        "part_0",
        "part_1",
    ]
    superseded_files = get_input_files(warehouse.read(NUMBERS))
    compact_table(warehouse, NUMBERS)
    warehouse.remove_superseded(NUMBERS)
    assert warehouse.append_batches(NUMBERS, df) == ["part_2"]
    assert collect_column(warehouse.read(NUMBERS), "id", "id") == list(range(6))
    assert len(collect_row_counts(warehouse.read(NUMBERS), "row_key")) == 6
    assert not any(path.exists() for path in superseded_files)


def test_partition_swap_does_not_rewrite_other_partitions(spark, warehouse):
    table = Table("by_parity", folders=("parity",))
    warehouse.swap_partitions(
        table, spark.range(4).selectExpr("id", "string(id % 2) AS parity")
    )
    even_files = {
        path
        for path in get_input_files(warehouse.read(table))
        if "parity=0" in path.parts
    }
    warehouse.swap_partitions(
        table, spark.range(1, 3).selectExpr("id + 10 AS id", "string(id) AS parity")
    )
    assert set(collect_row_counts(warehouse.read(table))) == {
        (0, "0"),
        (2, "0"),
        (11, "1"),
        (12, "2"),
    }
    assert even_files and even_files < get_input_files(warehouse.read(table))
    assert find_unused_folders(warehouse) == []


def test_tables_and_views_are_restored_in_new_catalog(spark, tmp_path):
    database = new_scratch_database_name()
    root = str(tmp_path / "it's a root")
    original_warehouse = Warehouse(spark, database, root)
    for size in (1, 2, 3):
        original_warehouse.replace(NUMBERS, spark.range(size))
    original_warehouse.append(NUMBERS, spark.range(2), "more")
    original_warehouse.publish_views(
        {
            "total": f"SELECT count(*) AS n FROM {original_warehouse.qualified(NUMBERS.name)}"
        }
    )
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert Warehouse(spark, database, root).relation("total").first().n == 5


def test_latest_partitions_are_restored_in_new_catalog_from_few_metadata_files(
    spark, tmp_path
):
    database = new_scratch_database_name()
    table = Table("by_name", folders=("name",))
    original_warehouse = Warehouse(spark, database, str(tmp_path))
    for row_id, partition_value in enumerate(["a/b", "c", "c", "c"]):
        original_warehouse.swap_partitions(
            table,
            spark.range(row_id, row_id + 1).withColumn("name", lit(partition_value)),
        )
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert set(
        collect_row_counts(Warehouse(spark, database, str(tmp_path)).read(table))
    ) == {(0, "a/b"), (3, "c")}
    assert (
        len(
            original_warehouse.folders.names(
                f"{original_warehouse.folder}/definitions/tables/{table.name}"
            )
        )
        == 2
    )


def test_reset_clears_only_its_own_database_and_keeps_data_files(spark, tmp_path):
    target_warehouse, other_warehouse = (
        Warehouse(spark, new_scratch_database_name(), str(tmp_path)) for _ in range(2)
    )
    files = get_input_files(target_warehouse.replace(NUMBERS, spark.range(3)))
    other_warehouse.replace(NUMBERS, spark.range(2))
    target_warehouse.reset()
    assert not Warehouse(spark, target_warehouse.database, str(tmp_path)).exists(
        NUMBERS
    )
    assert other_warehouse.read(NUMBERS).count() == 2
    assert all(path.exists() for path in files)


def test_reset_rejects_database_with_managed_tables(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.qualified("theirs"))
    with pytest.raises(ValueError, match="managed tables"):
        warehouse.reset()
    assert warehouse.relation("theirs").count() == 3


def test_managed_file_system_deletes_only_directories_it_created(spark, tmp_path):
    with pytest.raises(ValueError, match="not made by this run"):
        ManagedFileSystem(spark, str(tmp_path)).discard(str(tmp_path))


def test_unsafe_database_names_and_schema_changes_are_rejected(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="only letters"):
        Warehouse(spark, "../other", str(tmp_path))
    with pytest.raises(ValueError, match="is no warehouse"):
        Warehouse(spark, "default", str(tmp_path))
    warehouse.create_empty(NUMBERS)
    with pytest.raises(ValueError, match="other columns"):
        warehouse.replace(replace(NUMBERS, fields=NUMBERS.fields[:2]), spark.range(1))


def test_scratch_files_are_written_under_session_checkpoint_dir(spark):
    (file,) = get_input_files(materialize(spark.range(1, numPartitions=1)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(checkpoint_dir).path) in file.parents


def test_materialized_context_manager_cleans_up_files_on_error(spark):
    with pytest.raises(ZeroDivisionError), materialized(
        spark.range(1, numPartitions=1)
    ) as df:
        (file,) = get_input_files(df)
        raise ZeroDivisionError
    assert not file.parent.exists()


def test_workspace_deletes_its_tables_and_restores_session_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with Workspace(spark) as workspace:
        released_df, retained_df = (
            workspace.save(spark.range(1, numPartitions=1)) for _ in range(2)
        )
        files = [*get_input_files(released_df), *get_input_files(retained_df)]
        workspace.release(released_df, spark.range(1))
        assert [file.exists() for file in files] == [False, True]
    assert (
        not files[1].exists()
        and spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_setting
    )


def test_local_storage_is_rejected_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://example:7077")
    with pytest.raises(ValueError, match="local to this machine"):
        Warehouse(spark, new_scratch_database_name())
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="every executor"):
        get_scratch_root(spark)


def test_scratch_root_does_not_set_checkpoint_dir_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    assert get_scratch_root(spark).startswith("file:")


def test_fact_table_supports_data_skipping_after_append(spark, warehouse, test_data):
    fact_df = read_mart(spark, str(test_data / "sf0.1")).fact.withColumn(
        "hotel_key", expr("sign(booking_key % 9)")
    )
    warehouse.replace(FACT, fact_df.where("booking_key % 100 = 0"))
    warehouse.append(FACT, fact_df, "more")
    stored_df = warehouse.read(FACT)
    row_count = fact_df.count()
    (rarest_key, _), *_ = (
        fact_df.groupBy("booking_attr_key")
        .count()
        .orderBy("count", "booking_attr_key")
        .take(1)
    )
    assert (
        count_scanned_rows(stored_df.where("hotel_key = 0").select("adr"))
        < 0.2 * row_count
    )
    assert (
        count_scanned_rows(
            stored_df.where("arrival_date_key BETWEEN 700 AND 730").select("adr")
        )
        < 0.8 * row_count
    )
    assert (
        count_scanned_rows(stored_df.where("is_canceled = 1").select("adr"))
        < 0.8 * row_count
    )
    assert (
        count_scanned_rows(
            get_bookings_by_key(warehouse, "booking_attr_key", rarest_key)
        )
        < 0.5 * row_count
    )


def test_bloom_filters_do_not_bloat_small_fact_files(spark, warehouse, test_data):
    stored_df = warehouse.replace(
        FACT, read_mart(spark, str(test_data / "sf0.001")).fact.limit(5)
    )
    assert max(path.stat().st_size for path in get_input_files(stored_df)) < 20_000


def test_fact_layout_splits_skewed_partition_and_supports_data_skipping(
    spark, warehouse, test_data, as_if_large
):
    fact_df = read_mart(spark, str(test_data / "sf0.01")).fact.withColumn(
        "hotel_key", expr("sign(booking_key % 9)")
    )
    stored_df = warehouse.replace(FACT, fact_df)
    hot_partition_pdfs = [
        pq.read_table(path).to_pandas()
        for path in get_input_files(stored_df)
        if "hotel_key=1" in path.parts
    ]
    date_ranges = [
        pdf.query("is_canceled == 0").arrival_date_key.agg(["min", "max"])
        for pdf in hot_partition_pdfs
    ]
    assert max(map(len, hot_partition_pdfs)) < fact_df.count() / 4
    assert (
        sum(date_range["min"] <= 700 <= date_range["max"] for date_range in date_ranges)
        <= 2
    )
    assert "PartitionFilters: [isnotnull(hotel_key" in get_executed_plan(
        stored_df.where("hotel_key = 0")
    )
