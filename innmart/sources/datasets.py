"""Readers for a dataset: a directory with one `<table>.parquet` file or subdirectory per table.

Explicit schemas avoid schema inference, so opening a table does not trigger a Spark job.
"""

from pyspark.sql import DataFrame, SparkSession

from innmart.model.dimensions import DIMENSIONS, Dimension
from innmart.model.fields import LOAD_TS, key
from innmart.model.tables import (
    CORRECTIONS,
    ESCAPED_LINES,
    EXPORT_LINES,
    FACT,
    STAGING,
    Table,
)
from innmart.operators.star import Star

STAGED_BOOKINGS = Table("staged_bookings", STAGING.fields)
MART_FACT = Table("mart_booking", FACT.fields)
MART_DIMENSIONS: dict[Dimension, Table] = {
    dimension: Table(
        f"mart_{dimension.subject}",
        (key(dimension.key), *dimension.natural_fields, LOAD_TS),
    )
    for dimension in DIMENSIONS
}
DATASET_TABLES = (
    EXPORT_LINES,
    ESCAPED_LINES,
    STAGED_BOOKINGS,
    CORRECTIONS,
    MART_FACT,
    *MART_DIMENSIONS.values(),
)


def _read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one row per line."""
    return _read_table(spark, data_dir, EXPORT_LINES)


def read_escaped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of files delivered in the escaped dialect, where a record may span multiple lines."""
    return _read_table(spark, data_dir, ESCAPED_LINES)


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged bookings, which are typed but not yet cleaned."""
    return _read_table(spark, data_dir, STAGED_BOOKINGS)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the correction messages that update or delete staged bookings."""
    return _read_table(spark, data_dir, CORRECTIONS)


def read_mart(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema from past loads. Constraints were not enforced, so keys may be duplicated or orphaned."""
    return Star(
        fact=_read_table(spark, data_dir, MART_FACT),
        members={
            dimension: _read_table(spark, data_dir, table)
            for dimension, table in MART_DIMENSIONS.items()
        },
        fact_name=MART_FACT.name,
        names={dimension: table.name for dimension, table in MART_DIMENSIONS.items()},
    )
