"""Detect anomalies in schema-valid staged bookings: sanity rule violations, duplicates and rate outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, weekofyear

from innmart.functions.hashing import row_hash
from innmart.functions.measures import party_size
from innmart.model.fields import FIELD_NAMES
from innmart.operators.bookings import conform_bookings
from innmart.operators.lookup import lookup_join
from innmart.operators.quantiles import exact_quantiles
from innmart.sources.datasets import read_staged
from innmart.sources.scratch import materialize

QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}


def find_sanity_violations(staged: DataFrame) -> DataFrame:
    """Return one row per booking and violated sanity rule. Null values do not count as violations."""
    violation_flags = conform_bookings(staged).select(
        "psa_row_id",
        (col("adr") < 0).alias("negative_rate"),
        (~col("is_canceled").isin(0, 1) | ~col("is_repeated_guest").isin(0, 1)).alias(
            "flag_not_binary"
        ),
        (col("total_nights") == 0).alias("no_nights"),
        (party_size() == 0).alias("no_guests"),
        (col("arrival_date_week_number") != weekofyear("arrival_date")).alias(
            "week_mismatch"
        ),
    )
    return (
        violation_flags.unpivot("psa_row_id", None, "rule", "broken")
        .where("broken")
        .drop("broken")
    )


def find_duplicate_bookings(staged: DataFrame) -> DataFrame:
    """Return groups of exact duplicates. Duplicates within a load suggest a room block; across loads, a reload.

    Row hashes are counted first, so only rows with a duplicate hash are grouped by all fields.
    The final grouping compares actual values, so a hash collision cannot merge distinct bookings.
    """
    hashed = staged.withColumn("hash", row_hash(FIELD_NAMES))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().where("count > 1").select("hash")
    )
    return (
        lookup_join(hashed, duplicate_hashes, ["hash"], "left_semi")
        .groupBy(*FIELD_NAMES, "load_ts")
        .agg(F.min("psa_row_id").alias("first_row_id"), count("*").alias("rows"))
        .groupBy(*FIELD_NAMES)
        .agg(
            F.min("first_row_id").alias("first_row_id"),
            F.sum("rows").alias("copies"),
            count("*").alias("loads"),
            (F.sum("rows") - min_by("rows", "load_ts")).alias("reloaded_rows"),
        )
        .where("copies > 1")
        .select("first_row_id", "hotel", "copies", "loads", "reloaded_rows")
    )


def find_rate_outliers(
    staged: DataFrame, iqr_multiplier: int = 3, min_group_size: int = 20
) -> DataFrame:
    """Return bookings whose rate is over `iqr_multiplier` IQRs outside the quartiles for their hotel and room type."""
    group_columns = ["hotel", "reserved_room_type"]
    rates = staged.where(col("adr").isNotNull()).select(
        "psa_row_id", *group_columns, "adr"
    )
    quartiles = materialize(
        exact_quantiles(rates, group_columns, "adr", QUARTILES).where(
            col("size") >= min_group_size
        )
    )
    margin = (col("q3") - col("q1")) * iqr_multiplier
    bounds = quartiles.withColumns(
        {"low": col("q1") - margin, "high": col("q3") + margin}
    )
    return (
        lookup_join(rates, bounds, group_columns, "inner", null_safe=group_columns)
        .where("adr < low OR adr > high")
        .select(*rates.columns, *QUARTILES)
    )


def booking_sanity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged bookings that fail sanity checks, such as a negative rate or zero guests."""
    return find_sanity_violations(read_staged(spark, data_dir))


def repeated_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates among staged bookings, distinguishing room blocks from reloaded rows."""
    return find_duplicate_bookings(read_staged(spark, data_dir))


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily rate outliers per hotel and room type that could distort the KPIs."""
    return find_rate_outliers(read_staged(spark, data_dir))
