"""Anomaly detection that ranks bookings by how unusual their combination of values is.

The model is a small Bayesian network with a fixed structure: each feature is conditioned on a few parent features
(its context), with probabilities estimated from counts of the staged rows. A booking's score is its total surprisal
in bits, so a common rate at the wrong hotel stands out as much as a globally rare rate. Conditional counts are
leave-one-out, and sparse contexts are smoothed towards the value's marginal frequency.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    desc,
    expr,
    greatest,
    lit,
    log1p,
    log2,
    sign,
    when,
    xxhash64,
)

from innmart.functions.measures import is_valid_account
from innmart.operators.bookings import conform_bookings
from innmart.operators.lookup import lookup_join
from innmart.operators.numbering import with_position
from innmart.operators.sizes import repartition_small_scan
from innmart.sources.datasets import read_staged
from innmart.sources.scratch import Workspace

# Maps each feature to the parent features it is conditioned on.
FEATURE_CONTEXTS = {
    **dict.fromkeys(
        ("hotel", "room", "segment", "is_canceled", "is_repeated_guest"), ()
    ),
    "rate": ("hotel", "room"),
    "party": ("room",),
    "room_given": ("room",),
    "nights": ("segment",),
    "lead_time": ("segment",),
    "channel": ("segment",),
    "payment": ("segment",),
    "status": ("is_canceled",),
    "guest_history": ("is_repeated_guest",),
    "extras": ("is_canceled",),
}

# Smoothing pseudo-count: the weight, in bookings, of a feature's marginal distribution in every context.
PRIOR_BOOKINGS = 2


def _log_bucket(name: str, per_doubling: int = 1) -> Column:
    """Bucket a column on a signed log scale, so that 2 and 3 are similar but 2 and 200 are not."""
    value = col(name).cast("double")
    return (
        sign(value) * ceil(log1p(F.abs(value)) * (per_doubling / math.log(2)))
    ).cast("int")


def hash_features(staged_df: DataFrame) -> DataFrame:
    """Encode each booking as one hash per feature."""

    def bucketize(*names: str) -> list[Column]:
        return [coalesce(_log_bucket(name), lit(-1)) for name in names]

    features = {
        "hotel": ["hotel"],
        "is_canceled": ["is_canceled"],
        "is_repeated_guest": ["is_repeated_guest"],
        "room": ["reserved_room_type"],
        "room_given": ["assigned_room_type"],
        "segment": ["market_segment"],
        "channel": ["distribution_channel"],
        "rate": [_log_bucket("adr", per_doubling=2)],
        "nights": bucketize("total_nights"),
        "lead_time": bucketize("lead_time"),
        "party": bucketize("adults", "children", "babies"),
        "payment": [
            "deposit_type",
            is_valid_account("agent"),
            is_valid_account("company"),
        ],
        "status": [
            "reservation_status",
            sign(datediff("reservation_status_date", "arrival_date")),
        ],
        "guest_history": bucketize(
            "previous_cancellations", "previous_bookings_not_canceled"
        ),
        "extras": bucketize(
            "required_car_parking_spaces",
            "total_of_special_requests",
            "booking_changes",
        ),
    }
    return conform_bookings(staged_df).select(
        "psa_row_id", *(xxhash64(*cols).alias(name) for name, cols in features.items())
    )


def _hash_sql(*features: str) -> str:
    return f"xxhash64({', '.join(('0', *features))})"


def _cell_key_sql(feature: str) -> str:
    """Return the SQL expression that hashes a feature's value together with its parents' values."""
    return _hash_sql(*FEATURE_CONTEXTS[feature], feature)


def compute_surprisals(features_df: DataFrame, work: Workspace) -> DataFrame:
    """Compute the surprisal in bits of each feature value given its context, keyed by `trait` and `cell`."""
    stack_args = ", ".join(
        f"'{feature}', {_hash_sql(*parents)}, {feature}, {_cell_key_sql(feature)}"
        for feature, parents in FEATURE_CONTEXTS.items()
    )
    stacked_df = features_df.selectExpr(
        f"stack({len(FEATURE_CONTEXTS)}, {stack_args}) AS (trait, context, value, cell)"
    )
    counts_df = cells_df = work.save(
        stacked_df.groupBy("trait", "context", "value", "cell").count()
    )
    for margin in ("context", "value"):
        totals_df = cells_df.groupBy("trait", margin).agg(
            F.sum("count").alias(f"{margin}_count")
        )
        counts_df = lookup_join(
            counts_df, totals_df, ["trait", margin], sample_from=cells_df
        )
    smoothed_count = (
        col("count") - 1 + PRIOR_BOOKINGS * col("value_count") / features_df.count()
    )
    surprisal = log2((col("context_count") - 1 + PRIOR_BOOKINGS) / smoothed_count)
    return counts_df.select("trait", "cell", surprisal.alias("surprise"))


def score_bookings(features_df: DataFrame, surprisals_df: DataFrame) -> DataFrame:
    """Return each booking's anomaly `score` and the feature that contributes most to it."""
    joined_df = features_df
    surprisal_cols = {feature: col(f"{feature}_bits") for feature in FEATURE_CONTEXTS}
    for feature in FEATURE_CONTEXTS:
        cell_key = expr(_cell_key_sql(feature)).alias("cell")
        lookup_df = surprisals_df.where(col("trait") == feature).selectExpr(
            "cell", f"surprise AS {feature}_bits"
        )
        joined_df = lookup_join(
            joined_df.select("*", cell_key),
            lookup_df,
            ["cell"],
            sample_from=features_df.select(cell_key),
        ).drop("cell")
    max_surprisal = greatest(*surprisal_cols.values())
    main_reason = coalesce(
        *(
            when(surprisal == max_surprisal, feature)
            for feature, surprisal in surprisal_cols.items()
        )
    )
    return joined_df.select(
        "psa_row_id",
        sum(surprisal_cols.values()).alias("score"),
        main_reason.alias("main_reason"),
    )


def rank_anomalies(staged_df: DataFrame) -> DataFrame:
    """Rank bookings by descending anomaly score, returning each one's rank (`place`), score and main reason."""
    with Workspace(staged_df.sparkSession) as work:
        features_df = work.save(hash_features(repartition_small_scan(staged_df)))
        scored_df = work.save(
            score_bookings(
                features_df, work.save(compute_surprisals(features_df, work))
            )
        )
        return with_position(scored_df, [desc("score"), "psa_row_id"], "place").select(
            "place", *scored_df.columns
        )


def unusual_booking_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on the staged bookings and rank them all by anomaly score."""
    return rank_anomalies(read_staged(spark, data_dir))
