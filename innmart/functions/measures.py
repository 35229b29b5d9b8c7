"""Measures for nights, money and ratios. Money stays decimal, so sums do not depend on how rows are partitioned.

Expressions shared with the published SQL views are defined once as SQL strings, each with a Column wrapper.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

MONEY_TOTAL_TYPE = "decimal(28,4)"

# Dashboard buckets for a number of days, as (exclusive upper bound, label). The labels use en dashes.
DAY_BUCKETS = ((7, "<1w"), (30, "1w–1m"), (90, "1–3m"), (180, "3–6m"))
LAST_DAY_BUCKET = "6m+"


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def add_counts(*columns: str) -> Column:
    """Add count columns row-wise, treating null as 0."""
    return reduce(add, map(or_zero, columns))


def party_size() -> Column:
    """Return the number of guests on a booking, including babies."""
    return add_counts("adults", "children", "babies")


def is_valid_account(column: str) -> Column:
    """Return whether an agent or company column identifies an account. Both null and 0 mean no account."""
    return col(column).isNotNull() & (col(column) != 0)


def stay_value() -> Column:
    """Return the daily rate times the number of nights, whether or not the stay took place."""
    return coalesce("adr", lit(0).cast("decimal(10,4)")) * or_zero("total_nights")


def room_revenue() -> Column:
    """Return the stay value, or 0 for a cancelled booking. Only `is_canceled = 1` counts as cancelled."""
    return when(col("is_canceled") == 1, 0).otherwise(stay_value())


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return or_zero(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts without rounding, returning 0 if there are no non-null amounts."""
    return sum_or_zero(amount).cast(MONEY_TOTAL_TYPE)


def count_if_or_null(condition: Column) -> Column:
    """Count rows matching the condition. Unlike `count_if`, return null if it is never true or false."""
    return F.sum(condition.cast("int"))


def count_canceled() -> Column:
    """Count the rows where `is_canceled` is exactly 1."""
    return count_if(col("is_canceled") == 1)


def ratio_sql(numerator: str, denominator: str, precision: int = 18) -> str:
    """Return SQL for the exact quotient rounded half away from zero to 2 places, or null if the denominator is 0.

    Decimal division rounds its last digit, and double rounding can give the wrong result near a tie. Subtracting
    the remainder first truncates the quotient to 3 places instead, so it is only rounded once, at the end.
    """
    scaled = f"(CAST({numerator} AS DECIMAL(32,4)) * 1000BD)"
    divisor = f"NULLIF(CAST({denominator} AS {MONEY_TOTAL_TYPE}), 0)"
    return f"CAST(({scaled} - {scaled} % {divisor}) / {divisor} / 1000 AS DECIMAL({precision},2))"


def ratio(numerator: str, denominator: str) -> Column:
    """Return `ratio_sql` as a Column."""
    return expr(ratio_sql(numerator, denominator))


def percentage(part: str, total: str, precision: int = 18) -> Column:
    """Return `part` as an exactly rounded percentage of `total`, or null if `total` is not positive."""
    return when(expr(total) > 0, expr(ratio_sql(f"({part}) * 100BD", total, precision)))


def day_bucket_sql(days: str, label_unknown: bool = False) -> str:
    """Return SQL that buckets a number of days. Null stays null, or maps to the last bucket if `label_unknown`."""
    branches = " ".join(
        f"WHEN {days} < {bound} THEN '{label}'" for bound, label in DAY_BUCKETS
    )
    fallback_clause = "ELSE" if label_unknown else f"WHEN {days} IS NOT NULL THEN"
    return f"CASE {branches} {fallback_clause} '{LAST_DAY_BUCKET}' END"


def day_bucket(days: str, label_unknown: bool = False) -> Column:
    """Return `day_bucket_sql` as a Column."""
    return expr(day_bucket_sql(days, label_unknown))
