"""Helpers for comparing Spark results with DuckDB results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from innmart.sources.datasets import DATASET_TABLES


def run_duckdb(query: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in DATASET_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return pa.table(connection.sql(query))


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us", "UTC"))
    if pa.types.is_floating(column.type):
        return pa.array(
            [value and float(f"{value:.10g}") for value in column.to_pylist()],
            pa.float64(),
        )
    return column


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same types and rows, including duplicates, in the columns of `expected`."""
    names = expected.column_names
    assert [name for name in actual.column_names if name in names] == names
    actual_cols, expected_cols = (
        [_normalize_column(table[name]) for name in names]
        for table in (actual, expected)
    )
    assert [column.type for column in actual_cols] == [
        column.type for column in expected_cols
    ]
    actual_rows, expected_rows = (
        Counter(zip(*(column.to_pylist() for column in columns)))
        for columns in (actual_cols, expected_cols)
    )
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (
        extra or missing
    ), f"surplus rows such as {extra[:3]}, missing rows such as {missing[:3]}"


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def collect_column(df: DataFrame, name: str, order_by: str) -> list:
    return [row[name] for row in df.orderBy(order_by).collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows that a filtered single-table scan decodes after data skipping."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
