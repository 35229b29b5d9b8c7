"""Connected components by iterative graph contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

import random
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from innmart.operators.lookup import lookup_join
from innmart.operators.sizes import is_small
from innmart.sources.scratch import Workspace, materialize

# Number of Arrow batches a task contracts at a time: one million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100


def _relabel(rows: DataFrame, column: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    mapping_df = leaders_df.select(
        col("node").alias(column), col("leader").alias("_leader")
    )
    return (
        lookup_join(rows, mapping_df, [column])
        .withColumn(column, coalesce("_leader", column))
        .drop("_leader")
    )


def _elect_leaders(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Assign each node a leader: the lowest-ranked node connected to it within any one chunk of edges.

    Ranks are pseudorandom and reseeded on every iteration.
    """
    multiplier = random.Random(iteration).getrandbits(63) | 1

    def find_local_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            endpoints = pd.concat(chunk).to_numpy(np.int64).ravel()
            ranks, first_indices, inverse = np.unique(
                endpoints * multiplier, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            parents = np.arange(len(ranks))
            edges = inverse.reshape(-1, 2)
            while len(edges := edges[edges[:, 0] != edges[:, 1]]):
                np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
                while (parents != parents[parents]).any():
                    parents = parents[parents]
                edges = parents[edges]
            yield pd.DataFrame(
                {"node": nodes, "leader": nodes[parents], "rank": ranks[parents]}
            )

    candidates_df = edges_df.select("a", "b").mapInPandas(
        find_local_leaders, "node bigint, leader bigint, rank bigint"
    )
    return candidates_df.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _resolve_leaders(leader_mappings: list[DataFrame], work: Workspace) -> DataFrame:
    """Compose the per-iteration mappings to map each node of the first iteration to its final leader.

    Small mappings are applied in one pass. Large ones are composed in reverse order, so each is shuffled only once.
    """
    resolved_df, *remaining_mappings = leader_mappings
    if not all(map(is_small, remaining_mappings)):
        remaining_mappings = [work.save(_resolve_leaders(remaining_mappings, work))]
    for leaders_df in remaining_mappings:
        resolved_df = _relabel(resolved_df, "leader", leaders_df)
    return resolved_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, the ID of a representative node.

    Each iteration contracts nodes into their leaders, so the iteration count is logarithmic in component size
    regardless of topology. High-degree nodes cost an aggregation and a salted join; adjacency lists are never built.
    Node IDs must be bigints.
    """
    leader_mappings: list[DataFrame] = []
    with Workspace(edges_df.sparkSession) as work:
        while not leader_mappings or not edges_df.isEmpty():
            leaders_df = work.save(_elect_leaders(edges_df, len(leader_mappings)))
            leader_mappings.append(leaders_df)
            contracted_df = _relabel(
                _relabel(edges_df, "a", leaders_df), "b", leaders_df
            ).where("a <> b")
            edges_df = work.save(
                contracted_df.selectExpr(
                    "least(a, b) AS a", "greatest(a, b) AS b"
                ).distinct()
            )
        return materialize(
            _resolve_leaders(leader_mappings, work).withColumnRenamed(
                "leader", "component"
            )
        )
