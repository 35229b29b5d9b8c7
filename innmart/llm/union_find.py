"""Union-find over an edge table, implemented with joins and aggregations.

A forest is a table of `node` and `root` with one row for every non-root node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from innmart.operators.lookup import lookup_join
from innmart.sources.scratch import Workspace


def find(
    df: DataFrame,
    forest: DataFrame,
    node_col: str,
    name: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add or replace the column `name` with the root of the node in `node_col`."""
    roots = forest.select(col("node").alias(node_col), col("root").alias("_root"))
    joined = lookup_join(df, roots, [node_col], sample_from=sample_from)
    return joined.withColumn(name, coalesce("_root", node_col)).drop("_root")


def union(
    edges: DataFrame, work: Workspace, forest: DataFrame | None = None
) -> DataFrame:
    """Merge the edges `a`-`b` and an optional `forest` into a forest rooted at each component's smallest node.

    Each iteration links every root to its smallest neighbour, compresses paths and keeps the edges that still connect
    two trees. The number of trees per component at least halves every two iterations, and high-degree nodes are only
    aggregated or looked up. The edges are read more than once, so they should be materialized.
    """
    layers = [] if forest is None else [forest]
    edges = (
        _canonicalize_edges(edges)
        if forest is None
        else _contract_edges(edges, forest, work)
    )
    while not layers or not edges.isEmpty():
        parents = work.save(
            edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("root"))
        )
        layers.append(_compress_paths(parents, work))
        edges = _contract_edges(edges, layers[-1], work)
    merged = layers.pop()
    for layer in reversed(layers):
        merged = work.save(find(layer, merged, "root", "root").unionByName(merged))
    return merged


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").where("a < b")


def _contract_edges(edges: DataFrame, forest: DataFrame, work: Workspace) -> DataFrame:
    """Replace the saved edges with the distinct edges between the roots of their endpoints."""
    root_edges = find(
        find(edges, forest, "a", "a"), forest, "b", "b", sample_from=edges
    )
    contracted = work.save(_canonicalize_edges(root_edges).distinct())
    work.release(edges)
    return contracted


def _compress_paths(parents: DataFrame, work: Workspace) -> DataFrame:
    """Repeatedly point each node at its grandparent (pointer jumping) until every node points at a root."""
    while True:
        with_grandparents = find(parents, parents, "root", "grandparent")
        if with_grandparents.where("root <> grandparent").isEmpty():
            return parents
        compressed = work.save(
            with_grandparents.select("node", col("grandparent").alias("root"))
        )
        work.release(parents)
        parents = compressed
