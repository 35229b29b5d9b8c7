"""Write Parquet with a table's declared types, defaults and physical layout, regardless of data volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from innmart.model.tables import Table

# A few hundred megabytes per file for the widest table.
MAX_ROWS_PER_FILE = 10_000_000

# Predicate pushdown skips data page by page within a sorted file. Parquet's default is ten times as many rows.
ROWS_PER_PAGE = 2_000

# Number of candidate Bloom filter sizes, halving from 1 MB to 1 KB. Parquet picks the smallest that fits the values.
BLOOM_FILTER_SIZES = 11


def _repartition_by_range(df: DataFrame, table: Table, ranges: int | None) -> DataFrame:
    """Range-partition by the table's sort order, with the source partition ID as a tiebreaker to split equal keys."""
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *([ranges] if ranges else []), *map(expr, table.order), "_origin"
    )
    return partitioned_df.drop("_origin")


def _build_write_options(table: Table) -> dict[str, object]:
    options = {"maxRecordsPerFile": MAX_ROWS_PER_FILE}
    if table.order:
        options["parquet.page.row.count.limit"] = ROWS_PER_PAGE
    for name in table.searched:
        options["parquet.bloom.filter.adaptive.enabled"] = options[
            f"parquet.bloom.filter.enabled#{name}"
        ] = True
        options[f"parquet.bloom.filter.candidates.number#{name}"] = BLOOM_FILTER_SIZES
    return options


def write_table(
    table: Table,
    df: DataFrame,
    output_dir: str,
    key_offset: int = 0,
    ranges: int | None = None,
    kept: DataFrame | None = None,
) -> None:
    """Write `df` as Parquet to `output_dir`, which must not already exist.

    `ranges` is the number of range partitions for a sorted table. By default it depends on the data size.

    A missing `load_ts` column defaults to the write time. A missing key column is filled with unique,
    non-consecutive surrogate keys greater than `key_offset`. Keys are generated in the write task, whose output
    is committed or retried as a whole, so executor loss cannot produce duplicate keys.

    `kept` holds additional rows read directly from files that already have this layout, so they skip the shuffle.
    """
    input_columns = [name for name in table.columns if name in df.columns]
    df = df.selectExpr(*input_columns)
    if table.order:
        df = _repartition_by_range(df, table, ranges)
    if kept is not None:
        df = kept.selectExpr(*input_columns).unionByName(df)
    if table.order:
        df = df.sortWithinPartitions(*table.folders, *map(expr, table.order))
    first_key = max(key_offset, 0) + 1
    defaults = {
        "load_ts": "current_timestamp()",
        table.key: f"monotonically_increasing_id() + {first_key}",
    }
    exprs = {
        name: name if name in input_columns else defaults.get(name, name)
        for name in table.columns
    }
    typed_df = df.selectExpr(
        *(
            f"CAST({exprs[field.name]} AS {field.dtype}) AS {field.name}"
            for field in table.fields
        )
    )
    typed_df.write.options(**_build_write_options(table)).partitionBy(
        *table.folders
    ).parquet(output_dir)
