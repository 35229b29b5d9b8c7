"""Imputes missing daily rates for bookings that would otherwise contribute no revenue."""

import datetime
import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    when,
    year,
)

from innmart.functions.measures import or_zero
from innmart.insights.features import DEFAULT_CUTOFF, with_features, with_predictors
from innmart.model.tables import Table
from innmart.quality.run_report import store_summary
from innmart.sources.datasets import read_staged
from innmart.sources.scratch import materialized, create_scratch_warehouse
from innmart.sources.warehouse import Warehouse

RATE_ESTIMATES = Table("rate_estimates")
RATE_QUALITY = Table("rate_estimate_quality")

PREDICTORS = (
    "hotel",
    "reserved_room_type",
    "arrival_date_month",
    "meal",
    "market_segment",
    "party",
)

# Labels and predictions are clipped to these training set quantiles to limit the effect of data entry errors.
RATE_CLIP_QUANTILES = (0.002, 0.998)

# The price trend is applied for at most this many years on either side of the cutoff.
TREND_YEARS = 5

# Default prediction when the training set is empty.
FALLBACK_RATE = 1.0


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _fit_log_rates(train: DataFrame, rate: Column) -> LinearRegressionModel:
    """Fit weighted least squares on the mean log rate per predictor combination, equivalent to a row-level fit."""
    grouped = train.groupBy(*PREDICTORS, "years").agg(
        count("*").alias("count"), avg(log(rate)).alias("label")
    )
    regression = LinearRegression(
        weightCol="count", solver="l-bfgs", regParam=1e-3, maxIter=30, tol=1e-2
    )
    with materialized(grouped) as materialized_df:
        return regression.fit(with_features(materialized_df, PREDICTORS, ["years"]))


def evaluate_rate_estimates(estimates: DataFrame, baseline: float) -> DataFrame:
    """Compute the median absolute error on the holdout set for the model and for a constant `baseline`."""
    rate = col("adr").cast("double")
    return estimates.where("row_role = 'holdout'").agg(
        count("*").alias("bookings"),
        percentile_approx(F.abs(rate - col("predicted_adr")), 0.5).alias(
            "median_error"
        ),
        percentile_approx(F.abs(rate - baseline), 0.5).alias("baseline_median_error"),
    )


def estimate_rates(
    warehouse: Warehouse, staged: DataFrame, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Store predictions for bookings without a rate and for the holdout set, along with the holdout error.

    Predictors such as hotel, room and season affect the price multiplicatively, so the model is log-linear.
    It is trained only on arrivals before `cutoff`.
    """
    year_offset = _clamp(
        or_zero(year("arrival_date") - cutoff.year), -TREND_YEARS, TREND_YEARS
    )
    bookings = with_predictors(staged).withColumn("years", year_offset)
    rate = col("adr").cast("double")
    is_past = col("arrival_date") < cutoff
    train = bookings.where((rate > 0) & is_past)
    role = when(rate.isNull(), "missing").when((rate > 0) & ~is_past, "holdout")
    scoring_df = bookings.withColumn("row_role", role).where(
        col("row_role").isNotNull()
    )

    (quantiles,) = train.agg(
        percentile_approx(rate, [*RATE_CLIP_QUANTILES, 0.5])
    ).first()
    low, high, median = quantiles or [FALLBACK_RATE] * 3
    if low < high:
        model = _fit_log_rates(train, _clamp(rate, low, high))
        predicted = exp(_clamp(col("prediction"), math.log(low), math.log(high)))
        scoring_df = model.transform(
            with_features(scoring_df, PREDICTORS, ["years"])
        ).withColumn("predicted_adr", predicted)
    else:
        scoring_df = scoring_df.withColumn("predicted_adr", lit(median))
    estimates = warehouse.replace(
        RATE_ESTIMATES,
        scoring_df.select("psa_row_id", "row_role", "adr", "predicted_adr"),
    )
    store_summary(warehouse, RATE_QUALITY, evaluate_rate_estimates(estimates, median))
    return estimates


def missing_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily rates with a model trained on arrivals before 2024 and evaluated on later arrivals."""
    return estimate_rates(create_scratch_warehouse(spark), read_staged(spark, data_dir))
