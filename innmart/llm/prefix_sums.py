"""Distributed prefix sums over a whole table, with each task processing only one range partition."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from innmart.llm.arrays import counts_to_offsets
from innmart.sources.scratch import materialize


def with_prefix_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    value_col: str,
    name: str,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add column `name` with the exclusive prefix sum of the non-null integer column `value_col`, sorted by `order`.

    Rows are range-partitioned, sorted and summed within each partition, then offset by the totals of the preceding
    partitions (one value per shuffle partition). `store` materializes the partitions, because range boundaries are
    sampled and could change on recomputation.
    """

    def sum_within_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            sums = running_total + counts_to_offsets(batch[value_col].to_numpy())
            running_total = sums[-1]
            yield batch.append_column(name, pa.array(sums[:-1]))

    partitioned_df = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", spark_partition_id())
    )
    local_sums_df = store(
        partitioned_df.mapInArrow(
            sum_within_partition,
            StructType([*partitioned_df.schema, StructField(name, LongType())]),
        )
    )
    partition_totals = (
        local_sums_df.groupBy("_range")
        .agg(F.sum(value_col).alias("total"))
        .toArrow()
        .sort_by("_range")
    )
    partition_offsets = pa.table(
        {
            "_range": partition_totals["_range"],
            "_shift": counts_to_offsets(np.asarray(partition_totals["total"]))[:-1],
        }
    )
    joined_df = local_sums_df.join(
        broadcast(df.sparkSession.createDataFrame(partition_offsets)), "_range"
    )
    return joined_df.select(*df.columns, (col(name) + col("_shift")).alias(name))
