"""Connected components from LSH band buckets, without an all-pairs comparison within each bucket.

Each member is first compared only with its bucket's minimum node, the pivot. This resolves a duplicate group of any
size with one comparison per member. If a pivot's members still span several components, those outside the largest
component (`strays`) are compared with the others in tiles of bounded size, and each tile emits only its matching
edges. As a result, any two matching nodes that share a bucket end up in the same component.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from innmart.llm.union_find import find, union
from innmart.operators.lookup import lookup_join, with_group_aggregates
from innmart.sources.scratch import Workspace

# Average number of nodes on each side (`strays` and `members`) of a tile.
TILE_SIDE = 128


def generate_pivot_pairs(banded_df: DataFrame, work: Workspace) -> DataFrame:
    """Return distinct pairs of pivot `a` and bucket member `b`, given rows of `node` and its `buckets` array."""
    members = banded_df.select("node", explode("buckets").alias("bucket"))
    with_pivot_df = with_group_aggregates(members, "bucket", {"pivot": F.min("node")})
    return work.save(
        with_pivot_df.where("node <> pivot")
        .selectExpr("pivot AS a", "node AS b")
        .distinct()
    )


def get_paired_nodes(pairs_df: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with another node. Only these need their content compared."""
    return pairs_df.select(explode(array("a", "b")).alias("node")).distinct()


def join_pair_nodes(pairs_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """The pairs with the other columns of `nodes` twice, suffixed `_a` and `_b`."""
    joined_df = pairs_df
    for side in ("a", "b"):
        renames = {
            name: side if name == "node" else f"{name}_{side}"
            for name in nodes_df.columns
        }
        joined_df = lookup_join(
            joined_df,
            nodes_df.withColumnsRenamed(renames),
            [side],
            "inner",
            sample_from=pairs_df,
        )
    return joined_df


def link_candidates(
    pairs_df: DataFrame,
    edges_df: DataFrame,
    add_features: Callable[[DataFrame], DataFrame],
    match_tiles: Callable[[DataFrame], DataFrame],
    work: Workspace,
) -> DataFrame:
    """Build the union-find forest from the confirmed pivot pairs in `edges_df` and matches among each pivot's members.

    `add_features` adds the columns needed for comparison to rows of `pivot` and `node`. `match_tiles` then returns
    edges, as rows of `a` and `b`, from tiles with the array columns `strays` and `members`. Each array element is a
    struct of the added columns, the `node`, its current `root` and the `is_stray` flag.
    """
    forest = union(edges_df, work)
    roots_df = work.save(
        find(pairs_df.selectExpr("a AS pivot", "b AS node"), forest, "node", "root")
    )
    members = work.save(
        lookup_join(
            roots_df,
            work.save(_find_multi_component_pivots(roots_df)),
            ["pivot"],
            "inner",
        )
    )
    if members.isEmpty():
        return forest
    enriched_df = add_features(members)
    feature_cols = [name for name in enriched_df.columns if name not in members.columns]
    return union(
        work.save(match_tiles(_assign_tiles(enriched_df, feature_cols))), work, forest
    )


def should_compare(stray: Column, member: Column) -> Column:
    """Check whether two tile entries need comparing. Two strays appear in both orders, so only one order is kept."""
    return (stray["root"] != member["root"]) & (
        ~member["is_stray"] | (stray["node"] < member["node"])
    )


def _find_multi_component_pivots(roots_df: DataFrame) -> DataFrame:
    """Return pivots whose members span several components, with the largest one's root and the tile grid dimensions."""
    component_sizes_df = roots_df.groupBy("pivot", "root").count()
    pivot_sizes_df = component_sizes_df.groupBy("pivot").agg(
        F.sum("count").alias("size"), F.max(struct("count", "root")).alias("main")
    )
    return pivot_sizes_df.where("size > main.count").select(
        "pivot",
        col("main.root").alias("main_root"),
        ceil((col("size") - col("main.count")) / TILE_SIDE).alias("stray_blocks"),
        ceil(col("size") / TILE_SIDE).alias("member_blocks"),
    )


def _assign_tiles(members: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Replicate each member to every tile in its grid column, and each stray also to every tile in its grid row."""

    def build_tile_keys(
        block_count_col: str, key_fn: Callable[[Column], tuple]
    ) -> Column:
        field_names = ("row", "column", "as_stray")
        block_ids = sequence(lit(0), col(block_count_col) - 1)
        return transform(
            block_ids,
            lambda block: struct(
                *(lit(v).alias(n) for v, n in zip(key_fn(block), field_names))
            ),
        )

    is_stray = col("root") != col("main_root")
    row, column = (
        pmod(xxhash64("node"), block_count_col)
        for block_count_col in ("stray_blocks", "member_blocks")
    )
    member_tiles = build_tile_keys("stray_blocks", lambda block: (block, column, False))
    stray_tiles = when(
        is_stray, build_tile_keys("member_blocks", lambda block: (row, block, True))
    ).otherwise(array())
    entry = struct("node", "root", is_stray.alias("is_stray"), *feature_cols).alias(
        "entry"
    )
    side_filters = {"strays": col("as_stray"), "members": ~col("as_stray")}
    return (
        members.select("pivot", entry, inline(concat(member_tiles, stray_tiles)))
        .groupBy("pivot", "row", "column")
        .agg(
            *(
                collect_list(when(condition, col("entry"))).alias(name)
                for name, condition in side_filters.items()
            )
        )
        .where("size(strays) > 0 AND size(members) > 0")
        .select(*side_filters)
    )
