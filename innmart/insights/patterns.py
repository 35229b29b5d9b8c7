"""Mines frequent combinations of booking attributes with an above-average cancellation rate."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, getbit, lit, sequence, when

from innmart.functions.measures import count_canceled, sum_or_zero
from innmart.operators.sizes import get_shuffle_partitions
from innmart.sources.datasets import read_staged
from innmart.sources.scratch import materialize

ATTRIBUTES = [
    "market_segment",
    "distribution_channel",
    "customer_type",
    "deposit_type",
    "meal",
    "country",
]


def _mask_rare_values(counts: DataFrame, min_count: int) -> DataFrame:
    """Null out values too rare to appear in any frequent pattern, so that their rows can be aggregated together."""
    frequent_rows = (
        counts.unpivot("bookings", ATTRIBUTES, "attribute", "value")
        .dropna()
        .groupBy("attribute", "value")
        .agg(F.sum("bookings").alias("bookings"))
        .where(col("bookings") >= min_count)
        .collect()
    )
    frequent_values = {
        name: [row.value for row in frequent_rows if row.attribute == name]
        for name in ATTRIBUTES
    }
    return counts.withColumns(
        {
            name: when(col(name).isin(values), col(name))
            for name, values in frequent_values.items()
        }
    )


def mine_cancellation_patterns(
    staged: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_lift: Fraction = Fraction(5, 4),
) -> DataFrame:
    """Find patterns matching at least `min_support` of bookings with a cancellation lift of at least `min_lift`.

    Bookings are pre-aggregated by attribute combination. An attribute has at most 1 / `min_support` frequent
    values, and only combinations of those are expanded into sub-patterns. Both thresholds are checked with
    integer arithmetic, so a pattern exactly on a threshold is kept.
    """
    sum_exprs = [
        sum_or_zero("bookings").alias("bookings"),
        sum_or_zero("canceled").alias("canceled"),
    ]
    labeled = staged.where("is_canceled IN (0, 1)")
    counts = materialize(
        labeled.groupBy(ATTRIBUTES).agg(
            count("*").alias("bookings"), count_canceled().alias("canceled")
        )
    )
    total_bookings, total_canceled = counts.agg(*sum_exprs).first()
    min_count = math.ceil(total_bookings * min_support)
    in_subset = {
        name: getbit("subset", lit(bit)) == 1 for bit, name in enumerate(ATTRIBUTES)
    }
    null_bitmask = sum(
        col(name).isNull().cast("int") * 2**bit for bit, name in enumerate(ATTRIBUTES)
    )
    observed = col("canceled").cast("decimal(18,0)") * total_bookings
    expected = col("bookings").cast("decimal(18,0)") * total_canceled
    return (
        _mask_rare_values(counts, min_count)
        .groupBy(ATTRIBUTES)
        .agg(*sum_exprs)
        .repartition(get_shuffle_partitions(staged.sparkSession))
        .withColumn("subset", explode(sequence(lit(1), lit(2 ** len(ATTRIBUTES) - 1))))
        .where(col("subset").bitwiseAND(null_bitmask) == 0)
        .withColumns(
            {
                name: when(is_selected, col(name))
                for name, is_selected in in_subset.items()
            }
        )
        .groupBy(ATTRIBUTES)
        .agg(*sum_exprs)
        .where((col("bookings") >= min_count) & (col("canceled") > 0))
        .where(observed * min_lift.denominator >= expected * min_lift.numerator)
        .select(
            *ATTRIBUTES,
            "bookings",
            "canceled",
            (observed.cast("double") / expected.cast("double")).alias("lift")
        )
    )


def cancellation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the attribute combinations with at least 1% support and a cancellation lift of at least 1.25."""
    return mine_cancellation_patterns(read_staged(spark, data_dir))
