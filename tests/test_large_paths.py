"""Check that jobs return the same rows on the large-table code paths: salted shuffles, ranges and directories."""

from functools import partial

import pytest

from innmart.catalog import all_queries
from innmart.expected_sql import expected_sql
from innmart.operators.frames import run_concurrently
from tests.compare import assert_same_rows, run_duckdb
from tests.made_up import make_edge_case_tables, write_dataset

# Together, these queries cover every join that broadcasts its table only when it is small.
QUERIES_BY_AREA = {
    "repairs": (
        "merge_duplicate_members",
        "repair_orphan_keys",
        "export_wide_bookings",
    ),
    "corrections": (
        "merge_corrections",
        "booking_version_history",
        "restate_corrected_months",
    ),
    "checks": (
        "repeated_bookings",
        "rate_outliers",
        "reconcile_staging_to_fact",
        "agent_company_networks",
    ),
    "reports": (
        "all_hotel_kpis",
        "stream_resort_kpis",
        "stream_daily_corrections",
        "stream_early_corrections",
    ),
}


@pytest.mark.parametrize("area", QUERIES_BY_AREA)
def test_results_do_not_depend_on_broadcasts(spark, tmp_path, as_if_large, area):
    data_dir = write_dataset(tmp_path, make_edge_case_tables(seed=2))
    queries = [all_queries()[name] for name in QUERIES_BY_AREA[area]]

    def run_query(query):
        return query(spark, data_dir).toArrow()

    for query, result in zip(
        queries,
        run_concurrently(spark, (partial(run_query, query) for query in queries)),
    ):
        assert_same_rows(result, run_duckdb(expected_sql(query), data_dir))
