"""Skew-aware joins between a large DataFrame and a lookup table of any size."""

import math
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from innmart.operators.sizes import (
    hint_shuffle_join,
    is_small,
    get_shuffle_partitions,
    estimate_task_count,
)

# Hot keys are detected by sampling. The sample affects only partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20

# Each key sets three bits in one 64-bit word of the Bloom filter. The false positive rate is about 1%,
# and rises once the filter reaches its maximum size.
FILTER_KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: Collection[str] = (),
    sample_from: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join `rows` to `lookup_df` on the keys in `on`, which must have the same names and types on both sides.

    A small lookup table is broadcast. A large one is shuffled, and hot keys are salted in proportion to their
    share of the rows. If `rows` is expensive to compute, pass a cheaper DataFrame with a similar key distribution
    as `sample_from` for hot key detection. `how` is "left", "inner", "left_semi" or "left_anti".
    Keys listed in `null_safe` are compared with null-safe equality.
    If `may_broadcast` is false, the large-table plan is used regardless of size.
    """
    join_keys = list(on)
    if may_broadcast and is_small(lookup_df):
        lookup_df = broadcast(lookup_df)
    elif not rows.isStreaming:
        if rows.select(join_keys).dtypes != lookup_df.select(join_keys).dtypes:
            raise TypeError(
                f"the columns {', '.join(join_keys)} must have the same types on both sides"
            )
        hot_keys = _find_hot_keys(rows if sample_from is None else sample_from, on)
        lookup_df = hint_shuffle_join(lookup_df)
        if hot_keys or lookup_df.select(join_keys).dtypes != [(join_keys[0], "bigint")]:
            rows = _with_salt(rows, on, hot_keys, spark_partition_id() % col("_ways"))
            lookup_df = _with_salt(
                lookup_df, on, hot_keys, explode(sequence(lit(0), col("_ways") - 1))
            )
            join_keys.insert(0, "_salted_hash")
    aliases = {key: f"_their_{key}" for key in join_keys}
    conditions = [
        (
            col(key).eqNullSafe(col(aliases[key]))
            if key in null_safe
            else col(key) == col(aliases[key])
        )
        for key in join_keys
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        "_salted_hash", *aliases.values()
    )


def prefilter_by_keys(
    lookup_df: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join a large lookup table to the keys of a small batch, to reduce the shuffle in a subsequent join.

    For any other combination of sizes, the lookup table is returned unfiltered. Key comparison is null-safe.
    """
    keys = rows.select(*on)
    return (
        lookup_join(lookup_df, keys, on, "left_semi", on)
        if is_small(keys) and not is_small(lookup_df)
        else lookup_df
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose integer `key` may be in `lookup_df` and those whose key definitely is not.

    A size-bounded broadcast Bloom filter avoids shuffling `rows`, and only the first result needs an exact join.
    Both inputs are scanned more than once, so they should be materialized.
    """
    num_words = min(lookup_df.count() // FILTER_KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    hash_sql = f"xxhash64(bigint({key}))"
    word_index = expr(f"pmod(shiftright({hash_sql}, 18), {num_words})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined_df = rows.join(
        broadcast(bloom_filter_df), word_index == col("_word"), "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bitmask) == bitmask
    return joined_df.where(might_match).select(rows.columns), joined_df.where(
        ~might_match
    ).select(rows.columns)


def with_group_aggregates(
    rows: DataFrame, key: str, aggregates: dict[str, Column]
) -> DataFrame:
    """Add per-`key` aggregates to every row in a single shuffle of the rows. `key` must not be null.

    Rows with hot keys are not shuffled; their aggregates are computed separately and broadcast-joined back.
    The input is scanned more than once, so it should be materialized.
    """
    is_hot = xxhash64(key).isin(list(_find_hot_keys(rows, [key])))
    key_window = Window.partitionBy(key)
    cold_df = rows.where(~is_hot).withColumns(
        {name: agg.over(key_window) for name, agg in aggregates.items()}
    )
    hot_aggregates_df = (
        rows.where(is_hot)
        .groupBy(key)
        .agg(*(agg.alias(name) for name, agg in aggregates.items()))
    )
    return cold_df.unionByName(
        rows.where(is_hot).join(broadcast(hot_aggregates_df), key)
    )


def distinct_rows(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows with bounded task sizes, for data in which `key` is mostly unique.

    Map-side aggregation would hold each task's entire input in memory for little benefit, so it is used only for
    hot keys. The input is scanned more than once, so it should be materialized.
    """
    is_hot = xxhash64(key).isin(list(_find_hot_keys(rows, [key])))
    cold_df = rows.where(~is_hot).repartition(
        estimate_task_count(rows.sparkSession, rows.count()), key
    )
    return cold_df.distinct().unionByName(rows.where(is_hot).distinct())


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Return the number of salt buckets for each hot key, indexed by key hash.

    A key is hot if it would fill over half an average shuffle partition, so there are at most two per partition.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    counts_df = (
        rows.select(xxhash64(*on).alias("key_hash"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key_hash")
        .count()
        .where(col("count") >= MIN_SAMPLED_ROWS)
    )
    counts = dict(
        counts_df.orderBy(desc("count")).limit(2 * num_partitions + 1).collect()
    )
    avg_size = counts.pop(None, 0) / num_partitions
    return {
        key_hash: math.ceil(4 * count / avg_size)
        for key_hash, count in counts.items()
        if 2 * count > avg_size
    }


def _with_salt(
    rows: DataFrame, on: Sequence[str], hot: dict[int, int], salt: Column
) -> DataFrame:
    """Add a hash of the join keys, salted for hot keys. As the leading join key, it also avoids sorting on strings."""
    if not hot:
        return rows.withColumn("_salted_hash", xxhash64(*on))
    buckets_df = rows.sparkSession.createDataFrame(
        pa.table({"_key_hash": list(hot), "_ways": list(hot.values())})
    )
    return (
        rows.withColumn("_key_hash", xxhash64(*on))
        .join(broadcast(buckets_df), "_key_hash", "left")
        .fillna({"_ways": 1})
        .withColumn("_salt", salt)
        .withColumn("_salted_hash", col("_key_hash").bitwiseXOR(col("_salt")))
        .drop("_key_hash", "_ways", "_salt")
    )
