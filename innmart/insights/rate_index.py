"""A monthly rate index adjusted for changes in the mix of hotels and room types."""

import json
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, exp, format_string, log, struct

from innmart.operators.bookings import with_arrival_date
from innmart.sources.datasets import read_staged
from innmart.sources.scratch import materialize

# Fits each product's level given the current month effects, then refits each month's effect given those levels.
_UPDATE_EFFECTS_SQL = """
    WITH levels AS (
        SELECT sales, aggregate(sales, 0D, (total, sale) ->
                   total + sale.log_sum - sale.bookings * coalesce(effects[sale.year][sale.month - 1], 0)
               ) / sold AS level
        FROM (SELECT *, from_json(:effects, 'map<string, array<double>>')::MAP<INT, ARRAY<DOUBLE>> AS effects
              FROM {products})
    )
    SELECT year, month, sum(bookings) AS bookings, sum(log_sum) / sum(bookings) AS mean_log,
           sum(log_sum - bookings * level) / sum(bookings) AS effect
    FROM levels LATERAL VIEW inline(sales) sale
    GROUP BY year, month
"""


def _sales_by_product(staged: DataFrame) -> DataFrame:
    """Aggregate to one row per hotel and room type, with an array of monthly booking counts and summed log rates.

    The array size is bounded by the number of months, regardless of how many bookings a product has.
    """
    year = F.year("arrival_date").alias("year")
    month = F.month("arrival_date").alias("month")
    monthly_sales = struct("year", "month", "bookings", "log_sum")
    return (
        with_arrival_date(staged.where("is_canceled = 0 AND adr > 0"))
        .groupBy("hotel", "reserved_room_type", year, month)
        .agg(count("*").alias("bookings"), F.sum(log("adr")).alias("log_sum"))
        .dropna()
        .groupBy("hotel", "reserved_room_type")
        .agg(
            F.sum("bookings").alias("sold"), collect_list(monthly_sales).alias("sales")
        )
        .select("sold", "sales")
    )


def _update_month_effects(
    products: DataFrame, current_effects: Iterable[Row]
) -> DataFrame:
    """Run one iteration and return the updated month effects. Months missing from `current_effects` default to 0."""
    effects = defaultdict(lambda: [0.0] * 12)
    for row in current_effects:
        effects[row.year][row.month - 1] = row.effect
    return products.sparkSession.sql(
        _UPDATE_EFFECTS_SQL, args={"effects": json.dumps(effects)}, products=products
    )


def rate_index(staged: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each month's geometric mean rate and its effect in the model `rate = product level * month effect`.

    The two-way fixed effects model is fitted by alternating means. Bookings are scanned once and aggregated by
    product and month. Each iteration runs on those aggregates and collects only one row per month to the driver.
    """
    products = materialize(_sales_by_product(staged))
    month_effects = _update_month_effects(products, [])
    for _ in range(iterations - 1):
        month_effects = _update_month_effects(products, month_effects.collect())
    return month_effects.select(
        format_string("%d-%02d", "year", "month").alias("ym"),
        "bookings",
        exp("mean_log").alias("plain_rate"),
        exp("effect").alias("rate_index"),
    )


def mix_adjusted_rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly rate index adjusted for changes in the mix of hotels and room types sold."""
    return rate_index(read_staged(spark, data_dir))
