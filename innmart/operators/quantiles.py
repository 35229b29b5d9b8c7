"""Exact per-group quantiles, computed without sorting a group or collecting its values in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, when

from innmart.operators.lookup import lookup_join
from innmart.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's `size` and, for each named fraction in `quantiles`, the value at rank `ceil(size * q)`.

    `value_col` must be a non-null decimal column. The first pass builds a histogram of unit-width buckets to locate
    each target rank; the second counts exact values in those buckets only. Windows run only over these counts,
    so their size is bounded by the column's type rather than by the number of rows in a group.
    """
    bucketed_df = df.select(
        *keys, value_col, floor(col(value_col).cast("double")).alias("band")
    )
    window = Window.partitionBy(*keys)
    target_ranks_sql = ", ".join(
        f"'{name}', (size * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator}"
        for name, fraction in quantiles.items()
    )
    target_buckets_df = materialize(
        bucketed_df.groupBy(*keys, "band")
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(window),
                "through": F.sum("count").over(window.orderBy("band")),
            }
        )
        .selectExpr(
            "*", f"stack({len(quantiles)}, {target_ranks_sql}) AS (quantile, place)"
        )
        .withColumn("place", expr("place - (through - count)"))
        .where("place BETWEEN 1 AND count")
        .drop("through", "count")
    )
    bucket_window = Window.partitionBy(*keys, "quantile").orderBy(value_col)
    return (
        lookup_join(
            bucketed_df, target_buckets_df, [*keys, "band"], "inner", null_safe=keys
        )
        .groupBy(*keys, "quantile", "size", "place", value_col)
        .count()
        .withColumn("through", F.sum("count").over(bucket_window))
        .where("through >= place")
        .groupBy(*keys, "size")
        .agg(
            *(
                F.min(when(col("quantile") == name, col(value_col))).alias(name)
                for name in quantiles
            )
        )
    )
