"""Distributed row numbering and surrogate keys that never move a whole table or skewed group into one partition."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from innmart.functions.measures import or_zero
from innmart.sources.scratch import materialize


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a gapless, 1-based global row number sorted by `order`. The ordering must have no ties.

    Rows are range-partitioned, sorted and given consecutive IDs within each partition. Only each partition's first
    ID and row count are collected, to compute the offset that makes it follow the previous partition.
    `store` materializes the partitioned rows.
    """
    partitioned_df = store(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    offsets, next_position = {}, 1
    for partition, first_id, size in sorted(
        partitioned_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    ):
        offsets[partition] = next_position - first_id
        next_position += size
    table = pa.table(
        {
            "_range": pa.array(offsets.keys(), pa.int32()),
            "_shift": pa.array(offsets.values(), pa.int64()),
        }
    )
    joined_df = partitioned_df.join(
        broadcast(rows.sparkSession.createDataFrame(table)), "_range"
    )
    return joined_df.select(*rows.columns, (col("_id") + col("_shift")).alias(name))


def with_row_number_and_lead(
    rows: DataFrame,
    group_col: str,
    order: Sequence[str],
    *,
    place: str,
    next_of: str,
    next_as: str
) -> DataFrame:
    """Add `row_number` as `place` and `lead(next_of)` as `next_as` within each group, for groups of any size.

    Rows are range-partitioned by (group, order), so a skewed group spans several partitions and is windowed
    separately in each. Only a partition's last group can continue into the next, so the boundary table that combines
    the results has at most two rows per shuffle partition. `group_col` and `next_of` must not contain nulls.
    """
    ranged_df = materialize(
        rows.repartitionByRange(group_col, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    last_groups_df = (
        ranged_df.groupBy("_range")
        .agg(F.max(group_col).alias(group_col))
        .select(group_col)
    )
    cross_partition_window = Window.partitionBy(group_col).orderBy("_range")
    boundaries_df = (
        ranged_df.join(broadcast(last_groups_df), group_col, "left_semi")
        .groupBy(group_col, "_range")
        .agg(count("*").alias("size"), min_by(next_of, struct(*order)).alias("first"))
        .select(
            group_col,
            "_range",
            (F.sum("size").over(cross_partition_window) - col("size")).alias("_offset"),
            lead("first").over(cross_partition_window).alias("_after_piece"),
        )
    )
    local_window = Window.partitionBy(group_col, "_range").orderBy(*order)
    return ranged_df.join(
        broadcast(boundaries_df), [group_col, "_range"], "left"
    ).select(
        *rows.columns,
        (or_zero("_offset") + row_number().over(local_window)).alias(place),
        coalesce(lead(next_of).over(local_window), "_after_piece").alias(next_as),
    )
