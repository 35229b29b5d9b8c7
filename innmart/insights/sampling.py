"""Reproducible samples for manual spot checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit, row_number, struct, xxhash64

from innmart.sources.datasets import read_staged


def stratified_sample(
    staged_df: DataFrame, strata: Sequence[str], sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` row ids per stratum and attach the stratum's exact row count.

    The rows with the smallest id hashes are selected, so the sample is deterministic for a given seed.
    Each task shuffles only its own top `sample_size` rows per stratum.
    """
    window = Window.partitionBy(*strata)
    row_num = row_number().over(
        window.orderBy(xxhash64("psa_row_id", lit(seed)), "psa_row_id")
    )
    sampled_df = staged_df.select("psa_row_id", *strata, row_num.alias("draw")).where(
        col("draw") <= sample_size
    )
    counts_df = staged_df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    keyed_df = counts_df.select(struct(*strata).alias("stratum"), "stratum_rows")
    return sampled_df.join(keyed_df, struct(*strata) == col("stratum")).select(
        "psa_row_id", *strata, "stratum_rows"
    )


def audit_sample_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 staged bookings per hotel and cancellation flag."""
    return stratified_sample(read_staged(spark, data_dir), ["hotel", "is_canceled"])
