"""Range predicates that let a scan skip stored data unaffected by a batch."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    date_from_unix_date,
    lit,
    shiftright,
    unix_date,
)

# Maximum number of ranges per predicate, and approximate maximum number of buckets collected to build them.
MAX_RANGES = 48
MAX_CELLS = 4096
_CELL_BITS = range(0, 64, 6)


def build_range_filter(
    df: DataFrame, column: str, before: int = 0, after: int = 0
) -> Column:
    """Build a Parquet pushdown predicate covering the values of an integer or date `column` in the batch `df`.

    The predicate is a union of ranges, padded by `before` and `after` and split at the widest gaps, so an outlier
    adds only a narrow range of its own.
    """
    is_date = dict(df.dtypes)[column] == "date"
    values_df = df.select(
        (unix_date(column) if is_date else col(column)).cast("bigint").alias("value")
    ).dropna()
    counts = values_df.agg(
        *(approx_count_distinct(shiftright("value", bits)) for bits in _CELL_BITS)
    ).first()
    bucket = shiftright(
        "value",
        next(bits for bits, count in zip(_CELL_BITS, counts) if count <= MAX_CELLS),
    )
    bucket_ranges_df = values_df.groupBy(bucket).agg(
        F.min("value") - before, F.max("value") + after
    )
    ranges = sorted(row[1:] for row in bucket_ranges_df.collect())
    gaps = [
        (end, start)
        for (_, end), (start, _) in zip(ranges, ranges[1:])
        if start > end + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    endpoints = (
        [ranges[0][0], *(point for gap in widest_gaps for point in gap), ranges[-1][1]]
        if ranges
        else []
    )
    bounds = [
        date_from_unix_date(lit(point)) if is_date else lit(point)
        for point in endpoints
    ]
    return reduce(
        or_,
        (col(column).between(*pair) for pair in zip(bounds[::2], bounds[1::2])),
        lit(False),
    )
