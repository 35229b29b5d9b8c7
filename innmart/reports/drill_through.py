"""Drill through from a dashboard aggregate to the bookings of a single dimension member."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from innmart.model.tables import FACT, FACT_KEYS
from innmart.operators.frames import union_all
from innmart.operators.numbering import with_position
from innmart.sources.datasets import read_mart
from innmart.sources.scratch import Workspace, create_scratch_warehouse
from innmart.sources.warehouse import Warehouse

PROBES = ("rarest", "middle", "commonest")


def get_bookings_by_key(
    warehouse: Warehouse, key_column: str, key: int | None
) -> DataFrame:
    """Return the stored fact rows with the given key. Dictionary and Bloom filters let the scan skip row groups."""
    if key_column not in FACT_KEYS:
        raise ValueError(f"the key column must be one of {', '.join(FACT_KEYS)}")
    return warehouse.read(FACT).where(col(key_column) == key)


def select_probe_keys(fact_df: DataFrame) -> dict[tuple[str, str], int]:
    """Return the keys with the lowest, median and highest row counts, indexed by (searched column, probe)."""
    key_counts_df = (
        fact_df.unpivot([], list(FACT.searched), "key_column", "key")
        .dropna()
        .groupBy("key_column", "key")
        .count()
    )
    with Workspace(fact_df.sparkSession) as workspace:
        ranked_df = with_position(
            key_counts_df, ["key_column", "count", "key"], "place", workspace.save
        )
        probe_ranks = {
            (column, probe): rank
            for column, min_rank, max_rank in ranked_df.groupBy("key_column")
            .agg(F.min("place"), F.max("place"))
            .collect()
            for probe, rank in zip(
                PROBES, (min_rank, (min_rank + max_rank) // 2, max_rank)
            )
        }
        keys_by_rank = dict(
            ranked_df.where(col("place").isin(list(probe_ranks.values())))
            .select("place", "key")
            .collect()
        )
    return {probe: keys_by_rank[rank] for probe, rank in probe_ranks.items()}


def drill_through_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart's fact table and fetch bookings for the least, median and most used keys of three dimensions."""
    warehouse = create_scratch_warehouse(spark)
    fact_df = read_mart(spark, data_dir).fact
    warehouse.replace(FACT, fact_df)
    probe_keys = select_probe_keys(fact_df)
    return union_all(
        get_bookings_by_key(warehouse, column, probe_keys.get((column, probe))).select(
            lit(column).alias("key_column"), lit(probe).alias("probe"), "*"
        )
        for column in FACT.searched
        for probe in PROBES
    )
