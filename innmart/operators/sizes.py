"""DataFrame size estimates based on the optimizer's file statistics. None of these helpers triggers a Spark job."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

# Tables up to this size are broadcast even if automatic broadcast joins are disabled in the session.
ALWAYS_BROADCAST_BYTES = 1 << 20

# Up to this many Parquet bytes per task, use a shuffled hash join to avoid a sort.
HASH_JOIN_BYTES_PER_TASK = 4 << 20

# Below this many Parquet bytes per core, a scan has fewer row groups than there are cores.
SMALL_SCAN_BYTES_PER_CORE = 4 << 20

# This many bookings take under 100 MB in a task's hash table or sort, even with all dimension values attached.
ROWS_PER_TASK = 250_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly to `repartition` stops AQE from coalescing a write of many small files.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores and bounds the rows per task, regardless of shuffle settings."""
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses for broadcast decisions. It is far too high after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_source_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables in the DataFrame's query plan."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame is within the session's broadcast threshold.

    Its source files must be within it too, because Spark underestimates narrow projections of large tables.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return max(estimate_size_bytes(rows), estimate_source_bytes(rows)) <= max(
        threshold, ALWAYS_BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough."""
    return broadcast(rows) if is_small(rows) else rows


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a shuffled hash join if partitions fit in memory, else a sort-merge join. Assumes about one row per key."""
    task_bytes = max(
        estimate_size_bytes(rows), estimate_source_bytes(rows)
    ) / get_shuffle_partitions(rows.sparkSession)
    return rows.hint(
        "shuffle_hash" if task_bytes <= HASH_JOIN_BYTES_PER_TASK else "merge"
    )


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work. Otherwise a no-op."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        estimate_source_bytes(rows) < cores * SMALL_SCAN_BYTES_PER_CORE
        and len(rows.inputFiles()) < cores
    )
    return rows.repartition(cores) if is_small_scan else rows
