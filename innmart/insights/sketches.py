"""Single-pass approximate aggregations. Tasks keep fixed-size sketches, so shuffle size is independent of row count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from innmart.functions.hashing import row_hash
from innmart.functions.measures import is_valid_account
from innmart.model.dimensions import BOOKING_ATTR, CUSTOMER, HOTEL, MARKET
from innmart.model.fields import FIELD_NAMES
from innmart.model.tables import Table
from innmart.sources.datasets import read_staged
from innmart.sources.scratch import create_scratch_warehouse

# HyperLogLog with 2^14 registers: 0.8% standard error using at most 16 KB.
SKETCH_BITS = 14

PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

SKEW_COLUMNS = ("hotel", "country", "agent", "company")

# Counters per frequent-items sketch; the count error is below 0.1% of the row count.
MAX_TRACKED_VALUES = 4_096

AGENT_SUMMARIES = Table("agent_summaries")


def estimate_dimension_sizes(staged_df: DataFrame) -> DataFrame:
    """Estimate the cardinality of each dimension and the number of distinct bookings."""
    key_hashes = {
        HOTEL.table.name: when(col("hotel").isNotNull(), row_hash(["hotel"])),
        **{
            dimension.table.name: row_hash(dimension.natural)
            for dimension in (MARKET, CUSTOMER, BOOKING_ATTR)
        },
        "bookings": row_hash(FIELD_NAMES),
    }
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(name, SKETCH_BITS)).alias(name)
        for name in key_hashes
    )
    return (
        staged_df.withColumns(key_hashes)
        .agg(*estimates)
        .unpivot([], None, "subject", "estimate")
    )


def estimate_quantiles(
    staged_df: DataFrame, measures: tuple[str, ...] = ("adr", "lead_time")
) -> DataFrame:
    """Return the exact non-null count and approximate percentiles (observed values) per hotel and measure."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]

    def summarize(measure: str) -> Column:
        estimates = percentile_approx(
            col(measure).cast("double"), probabilities, QUANTILE_ACCURACY
        )
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_count"),
            estimates.alias("values"),
        )

    by_percentile = map_from_arrays(lit(list(PERCENTILES)), "values")
    return (
        staged_df.groupBy("hotel")
        .agg(array(*map(summarize, measures)).alias("summaries"))
        .select("hotel", inline("summaries"))
        .select("*", explode(by_percentile).alias("percentile", "estimate"))
        .select(
            "hotel",
            "measure",
            "percentile",
            "value_count",
            col("estimate").cast("decimal(14,4)"),
        )
    )


def find_frequent_values(
    staged_df: DataFrame,
    columns: tuple[str, ...] = SKEW_COLUMNS,
    min_share: float = 0.0075,
) -> DataFrame:
    """Return the values whose estimated count is at least `min_share` of all rows.

    The default is midway between 0.5% and 1%, so values at or above 1% are always found and those below 0.5% never are.
    """
    max_items = int(1 / min_share) + 1

    def top_k(name: str) -> Column:
        item_counts = expr(f"approx_top_k({name}, {max_items}, {MAX_TRACKED_VALUES})")
        return item_counts.cast(
            "array<struct<key_value: string, estimate: bigint>>"
        ).alias(name)

    return (
        staged_df.agg(count("*").alias("rows"), *map(top_k, columns))
        .unpivot("rows", None, "column_name", "top")
        .select("rows", "column_name", inline("top"))
        .where(
            col("key_value").isNotNull() & (col("estimate") >= col("rows") * min_share)
        )
        .drop("rows")
    )


def agent_summaries(staged_df: DataFrame) -> DataFrame:
    """Return the agent booking count and an HLL sketch of agents per hotel and year."""
    return (
        staged_df.where(is_valid_account("agent"))
        .groupBy("hotel", "arrival_date_year")
        .agg(
            count("*").alias("bookings"),
            hll_sketch_agg("agent", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_agents(summaries_df: DataFrame) -> DataFrame:
    """Estimate distinct agents per hotel and year, per hotel and overall. Accepts summaries from multiple loads."""
    scope = (
        when(grouping_id() == 0, "hotel_year")
        .when(grouping_id() == 1, "hotel")
        .otherwise("all")
    )
    return (
        summaries_df.rollup("hotel", "arrival_date_year")
        .agg(
            scope.alias("scope"),
            F.sum("bookings").alias("bookings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("agents"),
        )
        .select("scope", "hotel", "arrival_date_year", "bookings", "agents")
    )


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dimension cardinalities and the distinct booking count before a build."""
    return estimate_dimension_sizes(read_staged(spark, data_dir))


def approx_rate_and_lead_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of daily rates and lead times for every hotel."""
    return estimate_quantiles(read_staged(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys (hotels, countries, agents and companies) that will skew joins and file sizes."""
    return find_frequent_values(read_staged(spark, data_dir))


def approx_agent_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an agent sketch per hotel and year, then compute all rollups from the stored sketches alone."""
    return estimate_distinct_agents(
        create_scratch_warehouse(spark).replace(
            AGENT_SUMMARIES, agent_summaries(read_staged(spark, data_dir))
        )
    )
