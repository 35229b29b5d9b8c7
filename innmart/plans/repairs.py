"""Repair duplicate dimension members and orphaned foreign keys in a star schema with unenforced constraints."""

from collections.abc import Callable
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
)

from innmart.functions.dates import UNKNOWN_DATE
from innmart.model.dimensions import DATE, DIMENSIONS, Dimension
from innmart.model.tables import FACT_KEYS, Table
from innmart.operators.frames import run_concurrently
from innmart.operators.lookup import lookup_join
from innmart.operators.members import with_derived_attributes
from innmart.operators.star import (
    Members,
    Star,
    fact_table_for,
    has_member,
    get_unknown_date_key,
)
from innmart.plans.dimensions import import_dimension
from innmart.sources.datasets import read_mart
from innmart.sources.scratch import materialize, create_scratch_warehouse
from innmart.sources.warehouse import Warehouse

QUARANTINED_ORPHANS = Table("quarantine_broken_keys")

UNKNOWN_KEY = -1

# Natural key values for the unknown member. Natural key columns not listed here are null.
UNKNOWN_VALUES = {"full_date": UNKNOWN_DATE, "is_repeated_guest": 0}


def _count_true(conditions: list[Column]) -> Column:
    return reduce(add, (condition.cast("int") for condition in conditions))


def build_survivor_key_map(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each duplicate member's surrogate key to the smallest surrogate key with the same natural key."""
    duplicate_groups = (
        members.groupBy(dimension.natural)
        .agg(F.min(dimension.key).alias("surviving_key"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return (
        lookup_join(
            members,
            duplicate_groups,
            dimension.natural,
            "inner",
            null_safe=dimension.natural,
        )
        .selectExpr(f"{dimension.key} AS retired_key", "surviving_key")
        .where("retired_key <> surviving_key")
    )


def remap_fact_keys(fact: DataFrame, key_maps: Members) -> DataFrame:
    """Replace retired foreign keys with their surviving keys and add a per-row `changed_keys` count.

    The join strategy is chosen from the size of each stored key map, so only a large map shuffles the fact table.
    """
    remapped = fact.withColumn("changed_keys", lit(0))
    for dimension, key_map in key_maps.items():
        fact_key = dimension.fact_key
        changed_count = col("changed_keys") + col("surviving_key").isNotNull().cast(
            "int"
        )
        remapped = (
            lookup_join(
                remapped,
                key_map.withColumnRenamed("retired_key", fact_key),
                [fact_key],
                sample_from=fact,
            )
            .withColumns(
                {
                    fact_key: coalesce("surviving_key", fact_key),
                    "changed_keys": changed_count,
                }
            )
            .drop("surviving_key")
        )
    return remapped


def deduplicate_dimensions(
    warehouse: Warehouse,
    star: Star,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Write the star schema with one member per natural key; return the remapped fact rows, materialized by `store`.

    The fact table is rewritten before duplicate members are removed, so readers never see an orphaned key.
    """

    def write_key_map(dimension: Dimension) -> DataFrame:
        key_map = build_survivor_key_map(star.members[dimension], dimension)
        return warehouse.record(Table(f"retired_{dimension.subject}_keys"), key_map)

    key_maps = dict(
        zip(
            DIMENSIONS,
            run_concurrently(
                warehouse.spark, (partial(write_key_map, dim) for dim in DIMENSIONS)
            ),
        )
    )
    remapped = store(remap_fact_keys(star.fact, key_maps))
    warehouse.rewrite(fact_table_for(star.fact), remapped)

    def drop_retired_members(dimension: Dimension) -> None:
        retired_keys = key_maps[dimension].withColumnRenamed(
            "retired_key", dimension.key
        )
        import_dimension(
            warehouse,
            dimension,
            star.members[dimension].join(retired_keys, dimension.key, "left_anti"),
        )

    run_concurrently(
        warehouse.spark,
        (partial(drop_retired_members, dimension) for dimension in DIMENSIONS),
    )
    return remapped


def with_unknown_member(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the unknown member unless a member with `UNKNOWN_KEY` already exists."""
    if not members.where(col(dimension.key) == UNKNOWN_KEY).isEmpty():
        return members
    values = {
        field.name: lit(UNKNOWN_VALUES.get(field.name)).cast(field.dtype)
        for field in dimension.natural_fields
    }
    values |= {dimension.key: lit(UNKNOWN_KEY), "load_ts": current_timestamp()}
    unknown_member = members.sparkSession.range(1, numPartitions=1).withColumns(values)
    return members.unionByName(
        with_derived_attributes(unknown_member, dimension).select(members.columns)
    )


def repair_orphans(warehouse: Warehouse, star: Star) -> DataFrame:
    """Write the star schema with null and orphaned keys mapped to unknown members; return the repaired bookings.

    Write order matters: orphaned rows are quarantined first, then unknown members are added to the dimensions,
    and the fact table is rewritten last.
    """
    flagged = star.with_membership().withColumn(
        "repaired_keys", _count_true([~has_member(dim) for dim in DIMENSIONS])
    )
    orphans = warehouse.record(QUARANTINED_ORPHANS, flagged.where("repaired_keys > 0"))
    fallback_keys = dict.fromkeys(DIMENSIONS, UNKNOWN_KEY)
    if (unknown_date_key := get_unknown_date_key(star.members[DATE])) is not None:
        fallback_keys[DATE] = unknown_date_key
    orphan_counts = orphans.agg(
        *(count_if(~has_member(dim)).alias(dim.subject) for dim in DIMENSIONS)
    ).first()

    def write_dimension(dimension: Dimension) -> None:
        members = star.members[dimension]
        if orphan_counts[dimension.subject] and fallback_keys[dimension] == UNKNOWN_KEY:
            members = with_unknown_member(members, dimension)
        import_dimension(warehouse, dimension, members)

    run_concurrently(
        warehouse.spark,
        (partial(write_dimension, dimension) for dimension in DIMENSIONS),
    )
    key_exprs = {
        dim.fact_key: when(has_member(dim), col(dim.fact_key)).otherwise(
            fallback_keys[dim]
        )
        for dim in DIMENSIONS
    }
    warehouse.rewrite(fact_table_for(star.fact), flagged.withColumns(key_exprs))
    return (
        orphans.withColumns(key_exprs)
        .select("booking_key", *FACT_KEYS, "repaired_keys")
        .distinct()
    )


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the mart's dimensions by natural key and return each booking's remapped foreign keys."""
    remapped = deduplicate_dimensions(
        create_scratch_warehouse(spark), read_mart(spark, data_dir)
    )
    return remapped.select("booking_key", *FACT_KEYS, "changed_keys").distinct()


def repair_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the mart's null and orphaned foreign keys to unknown members so that inner joins keep those bookings."""
    return repair_orphans(create_scratch_warehouse(spark), read_mart(spark, data_dir))
