"""Approximate nearest-neighbour search by cosine similarity, using a sharded multiprobe p-stable LSH index."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from innmart.llm.stable_hashing import LSHConfig, ShardIndex
from innmart.operators.lookup import lookup_join
from innmart.sources.scratch import Workspace, materialize

# Average number of values (vector components plus hash table entries) per shard or query block.
SHARD_VALUES = 4_000_000
NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    lsh_config: LSHConfig = LSHConfig(),
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and the exact cosine `score`.

    Both inputs have `vec_id` and `embedding` columns. Every vector is indexed and sharded by id, so clusters of
    identical vectors cannot cause skew. Each query block probes every shard, and the per-shard results are merged.

    A query never matches its own id, and ties go to the smaller id. Only vectors of the same dimension are compared.
    A row is skipped if its id is null or its vector is null, empty, zero, or has a null or non-finite component. Rows
    are deduplicated by id, keeping the minimum vector. Other columns are ignored; empty input gives an empty result.
    """
    spark = vectors.sparkSession
    with Workspace(spark) as work:
        valid_vectors = work.save(_clean_vectors(vectors))
        valid_queries = work.save(_clean_vectors(queries))
        grid = work.save(
            _plan_search_grid(valid_vectors, valid_queries, lsh_config, shard_values)
        )
        grouped_inputs = [
            lookup_join(df, grid, ["length"], "inner")
            .withColumn(partition_col, pmod(xxhash64("vec_id"), f"{partition_col}s"))
            .withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            )
            .drop("shards", "blocks")
            .groupBy("length", "shard", "block")
            for df, partition_col, replica_col in (
                (valid_vectors, "shard", "block"),
                (valid_queries, "block", "shard"),
            )
        ]

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            neighbours = []
            if len(shard) and len(block):
                index = ShardIndex(*_as_arrays(shard), lsh_config)
                for query_id, query in zip(*_as_arrays(block)):
                    neighbours += [
                        (query_id, *neighbour)
                        for neighbour in zip(*index.nearest(query_id, query, k))
                    ]
            return pa.Table.from_struct_array(
                pa.array(neighbours, pa.struct(NEIGHBOURS_SCHEMA))
            )

        candidates = (
            grouped_inputs[0]
            .cogroup(grouped_inputs[1])
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return materialize(ranked.where(col("rank") <= k))


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("length", size("embedding"))
    )


def _plan_search_grid(
    vectors: DataFrame, queries: DataFrame, lsh_config: LSHConfig, shard_values: int
) -> DataFrame:
    """Count `shards` and query `blocks` per dimension. Extra blocks use idle cores without affecting results."""
    n_partitions = ceil(F.sum(col("length") + lsh_config.tables) / shard_values)
    shard_counts = vectors.groupBy("length").agg(n_partitions.alias("shards"))
    block_counts = queries.groupBy("length").agg(n_partitions.alias("blocks"))
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    return shard_counts.join(block_counts, "length").withColumn(
        "blocks", greatest("blocks", ceil(n_cores / col("shards")))
    )


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), table[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
