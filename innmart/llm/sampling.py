"""Size-limited samples of labelled rows for training classifiers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from innmart.operators.lookup import lookup_join
from innmart.sources.scratch import materialized


def balanced_sample(
    df: DataFrame, label: str, row_hash: Column, max_rows: int
) -> pa.Table:
    """Sample up to `max_rows` labelled rows, balanced across labels as far as their row counts allow.

    The 64-bit `row_hash` gives each row a random rank within its label, and the lowest ranks overall are selected.
    """
    with materialized(df.groupBy(label).agg(count("*").alias("_rows"))) as counts:
        ranked = lookup_join(df, counts, [label], "inner").withColumn(
            "_turn", (row_hash / 2.0**64 + 0.5) * col("_rows")
        )
        sampled = (
            ranked.where(col("_turn") <= max_rows)
            .orderBy("_turn", label)
            .limit(max_rows)
        )
        return sampled.select(*df.columns).toArrow()
