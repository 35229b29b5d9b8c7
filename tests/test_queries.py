"""End-to-end tests that run every query on a sample dataset, edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from innmart.catalog import all_queries
from innmart.expected_sql import expected_sql, sql_path
from tests.compare import assert_same_rows, run_duckdb
from tests.made_up import make_edge_case_tables, write_dataset

QUERIES = all_queries()


@pytest.fixture(scope="module")
def datasets(test_data, tmp_path_factory):
    return {
        "sample": str(test_data / "sf0.001"),
        "odd": write_dataset(tmp_path_factory.mktemp("odd"), make_edge_case_tables()),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Run the selected test cases concurrently, since one query on tables this small leaves most cores idle."""

    def run_query(name, dataset):
        return QUERIES[name](spark, datasets[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def assert_generated_column_is_valid(result, name):
    values = result[name].to_pylist()
    assert None not in values
    if name == "load_ts":
        return
    assert len(set(values)) == len(values)
    stored_keys = (
        result["stored_key"].to_pylist()
        if "stored_key" in result.column_names
        else [None] * len(values)
    )
    max_stored_key = max([0, *filter(None, stored_keys)])
    assert all(
        key > max_stored_key if stored_key is None else key == stored_key
        for key, stored_key in zip(values, stored_keys)
    )


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(results, datasets, name, dataset):
    """Compare each query with its reference SQL. Queries without one are smoke-tested here and have their own tests."""
    result = results[name, dataset].result()
    if sql_path(QUERIES[name]).exists():
        expected = run_duckdb(expected_sql(QUERIES[name]), datasets[dataset])
        assert_same_rows(result, expected)
        for column in set(result.column_names) - set(expected.column_names):
            assert_generated_column_is_valid(result, column)
