"""Helpers for reading corpus tables and joining per-document results back to their rows.

A document is a row with a `doc_id` and a `text`. Results are keyed by the id and a hash of the text, so different
texts with a null or shared id get separate results, while duplicate rows share one.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from innmart.operators.sizes import (
    broadcast_if_small,
    hint_shuffle_join,
    repartition_small_scan,
)

DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of a dataset's tables: `documents`, `embeddings` or `benchmark`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def select_text_columns(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols`, to avoid name collisions with an operator's internal columns."""
    return repartition_small_scan(
        docs_df.select(col("doc_id").cast("long"), sanitized_text(), *extra_cols)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _join_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    how: str,
    join_keys: dict[str, Column] | None,
) -> tuple[DataFrame, str]:
    """Join the results as one struct column, uniquely named to avoid collisions. Return the join and that name."""
    struct_name, join_keys = f"found_{uuid.uuid4().hex}", join_keys or {
        "doc_id": col("doc_id"),
        "text_hash": text_hash(),
    }
    packed_df = results_df.select(struct("*").alias(struct_name))
    return (
        docs_df.join(
            packed_df,
            [
                expr.eqNullSafe(col(struct_name)[field])
                for field, expr in join_keys.items()
            ],
            how,
        ),
        struct_name,
    )


def with_result_columns(
    docs_df: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    join_keys: dict[str, Column] | None = None,
) -> DataFrame:
    """Add or replace the columns that `build_columns` derives from each document's result (a struct, null if unmatched).

    `join_keys` overrides the default join key by mapping key columns of `results_df` to expressions over `docs_df`.
    """
    joined_df, struct_name = _join_results(
        docs_df, hint_shuffle_join(results_df), "left", join_keys
    )
    return joined_df.withColumns(build_columns(col(struct_name))).drop(struct_name)


def drop_matched_documents(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return the documents that have no matching row in `results_df`."""
    return _join_results(docs_df, broadcast_if_small(results_df), "left_anti", None)[0]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it in every lambda that uses it."""
    return transform(array(value), body)[0]
