"""Tests for the physical plans that matter most at scale: scans, shuffles and operator placement."""

import re

import pytest

from innmart.catalog import all_queries
from innmart.plans.corrections import latest_corrections
from innmart.sources.datasets import read_corrections
from tests.compare import get_executed_plan


@pytest.fixture
def data_dir(test_data, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return str(test_data / "sf0.001")


def get_scanned_columns(plan: str, table: str) -> list[set[str]]:
    scans = re.findall(rf"FileScan parquet \[(.*?)\].*/{table}\.parquet", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        (
            "market_customer_cube",
            "mart_booking",
            "market_key customer_key is_canceled est_room_revenue",
        ),
        ("approx_hot_keys", "staged_bookings", "hotel country agent company"),
    ],
)
def test_large_table_is_scanned_once_with_column_pruning(
    spark, data_dir, name, table, columns
):
    assert get_scanned_columns(
        get_executed_plan(all_queries()[name](spark, data_dir)), table
    ) == [set(columns.split())]


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir):
    ranked_dfs = [
        all_queries()[name](spark, data_dir)
        for name in ("top_agents_per_hotel", "audit_sample_by_hotel")
    ]
    for df in (*ranked_dfs, latest_corrections(read_corrections(spark, data_dir))):
        assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(df))
