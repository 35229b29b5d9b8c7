"""Scores how likely a booking is to be cancelled."""

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, try_divide

from innmart.functions.measures import sum_or_zero
from innmart.insights.features import DEFAULT_CUTOFF, with_features, with_predictors
from innmart.model.tables import Table
from innmart.quality.run_report import store_summary
from innmart.sources.datasets import read_staged
from innmart.sources.folders import generate_unique_name
from innmart.sources.scratch import materialized, create_scratch_warehouse
from innmart.sources.warehouse import Warehouse

RISK_SCORES = Table("cancellation_risk")
RISK_QUALITY = Table("cancellation_risk_quality")

PREDICTORS = (
    "hotel",
    "market_segment",
    "deposit_type",
    "lead_band",
    "is_repeated_guest",
    "canceled_before",
    "needs_parking",
    "requests",
)

# L2 regularization strength as an equivalent number of rows, so its effect shrinks as the training set grows.
PRIOR_ROWS = 100

RISK_HISTOGRAM_BINS = 10_000


def train_risk_model(
    train_counts: DataFrame, num_bookings: int, model_path: str
) -> None:
    """Fit a logistic regression weighted by the `count` per predictor combination and label. Save it to a new path."""
    regression = LogisticRegression(
        labelCol="is_canceled",
        weightCol="count",
        regParam=PRIOR_ROWS / num_bookings,
        maxIter=30,
        tol=1e-3,
    )
    regression.fit(with_features(train_counts, PREDICTORS)).save(model_path)


def score_with_saved_model(bookings: DataFrame, model_path: str) -> DataFrame:
    """Add a `risk` column with each booking's predicted cancellation probability."""
    scored = LogisticRegressionModel.load(model_path).transform(
        with_features(bookings, PREDICTORS)
    )
    return scored.withColumn("risk", vector_to_array(col("probability"))[1])


def evaluate_risk_scores(scores: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve, the mean predicted risk and the actual cancellation rate.

    AUC is computed from a histogram of `RISK_HISTOGRAM_BINS` bins, which bounds the unpartitioned window's input.
    """
    histogram = scores.groupBy(
        floor(col("risk") * RISK_HISTOGRAM_BINS).alias("step")
    ).agg(
        F.sum("is_canceled").alias("canceled"),
        F.sum(1 - col("is_canceled")).alias("kept"),
        F.sum("risk").alias("risk"),
    )
    negatives_below = F.sum("kept").over(Window.orderBy("step")) - col("kept") / 2
    num_bookings = F.sum(col("canceled") + col("kept"))
    num_pairs = F.sum("canceled").cast("double") * F.sum("kept")
    return histogram.withColumn("outranked", negatives_below).agg(
        num_bookings.alias("bookings"),
        try_divide(F.sum(col("canceled") * col("outranked")), num_pairs).alias(
            "area_under_roc"
        ),
        (F.sum("risk") / num_bookings).alias("mean_risk"),
        (F.sum("canceled") / num_bookings).alias("canceled_share"),
    )


def assess_cancellation_risk(
    warehouse: Warehouse, staged: DataFrame, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on arrivals before `cutoff`, then store risk scores and evaluation metrics for later arrivals.

    If the training set lacks either class, its Laplace-smoothed cancellation rate is saved instead of a model.
    """
    labeled = with_predictors(staged).where("is_canceled IN (0, 1)")
    train = labeled.where(col("arrival_date") < cutoff)
    holdout = labeled.where(col("arrival_date") >= cutoff)
    with materialized(
        train.groupBy(*PREDICTORS, "is_canceled").count()
    ) as train_counts:
        total, canceled = train_counts.agg(
            sum_or_zero("count"), sum_or_zero(expr("count * is_canceled"))
        ).first()
        model_path = (
            f"{warehouse.folder}/models/{RISK_SCORES.name}/{generate_unique_name()}"
        )
        if 0 < canceled < total:
            train_risk_model(train_counts, total, model_path)
            scored = score_with_saved_model(holdout, model_path)
        else:
            warehouse.folders.update_note(
                model_path, {"risk": (canceled + 1) / (total + 2)}
            )
            scored = holdout.withColumn(
                "risk", lit(warehouse.folders.read_note(model_path)["risk"])
            )
    scores = warehouse.replace(
        RISK_SCORES, scored.select("psa_row_id", "is_canceled", "risk")
    )
    store_summary(warehouse, RISK_QUALITY, evaluate_risk_scores(scores))
    return scores


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a cancellation model on arrivals before 2024 and score later arrivals."""
    return assess_cancellation_risk(
        create_scratch_warehouse(spark), read_staged(spark, data_dir)
    )
