"""Tests for the statistical models, evaluated on holdout bookings and against brute-force reference results."""

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from innmart.insights.cancellation_risk import RISK_QUALITY, assess_cancellation_risk
from innmart.insights.forecast import forecast_arrivals
from innmart.insights.missing_rates import RATE_QUALITY, estimate_rates
from innmart.insights.rate_index import rate_index
from innmart.insights.segments import (
    SEGMENT_PROFILES,
    CLUSTER_FEATURES,
    cluster_stays,
    segment_stays,
)
from innmart.insights.unusual import rank_anomalies
from innmart.model.tables import STAGING
from innmart.operators.bookings import conform_bookings
from innmart.sources.datasets import STAGED_BOOKINGS, read_staged
from tests.compare import collect_column
from tests.made_up import make_df, make_edge_case_tables, staged

LATER = {"arrival_date_year": 2024}


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def bookings(request, spark, test_data):
    return read_staged(spark, str(test_data / request.param))


def to_conformed_pandas(bookings) -> pd.DataFrame:
    columns = [
        "hotel",
        "reserved_room_type",
        "is_canceled",
        "double(adr)",
        "date_format(arrival_date, 'yyyy-MM') AS ym",
    ]
    return (
        conform_bookings(bookings)
        .where("arrival_date IS NOT NULL")
        .selectExpr(*columns)
        .toArrow()
        .to_pandas()
    )


def test_risk_model_meets_auc_and_calibration_thresholds_on_holdout(
    warehouse, bookings
):
    scores = assess_cancellation_risk(warehouse, bookings).toArrow().to_pandas()
    canceled = scores.is_canceled == 1
    auc = (scores.risk.rank()[canceled].mean() - (canceled.sum() + 1) / 2) / (
        ~canceled
    ).sum()
    assert len(scores) == len(
        to_conformed_pandas(bookings).query("ym >= '2024' and is_canceled <= 1")
    )
    assert auc >= 0.72
    assert abs(scores.risk.mean() - canceled.mean()) <= 0.05
    assert warehouse.read(RISK_QUALITY).first().area_under_roc == pytest.approx(
        auc, abs=0.001
    )


def test_risk_model_avoids_target_leakage_and_handles_unseen_values(spark, warehouse):
    training_rows = [
        {"is_canceled": 1, "deposit_type": "None"},
        {"deposit_type": "Prepaid"},
    ] * 50
    outcome = {
        "is_canceled": 1,
        "reservation_status": "Canceled",
        "assigned_room_type": "Z",
        "booking_changes": 9,
    }
    unseen_values = {
        "hotel": "New",
        "deposit_type": None,
        "lead_time": None,
        "adults": 255,
    }
    scoring_rows = [
        LATER,
        LATER | outcome,
        LATER | {"deposit_type": "Prepaid"},
        LATER | unseen_values,
    ]
    baseline_risk, with_outcome_risk, prepaid_risk, unseen_risk = collect_column(
        assess_cancellation_risk(
            warehouse, staged(spark, *training_rows, *scoring_rows)
        ),
        "risk",
        "psa_row_id",
    )
    assert baseline_risk == with_outcome_risk
    assert 0 < prepaid_risk < unseen_risk < baseline_risk < 1


def test_risk_falls_back_to_smoothed_base_rate_without_usable_training_data(
    spark, warehouse
):
    assert (
        assess_cancellation_risk(warehouse, staged(spark, {}, {}, LATER)).first().risk
        == 0.25
    )


def test_rate_estimates_beat_median_baseline_on_holdout(warehouse, bookings):
    estimates = (
        estimate_rates(warehouse, bookings)
        .withColumn("adr", col("adr").cast("double"))
        .toArrow()
        .to_pandas()
    )
    holdout = estimates.query("row_role == 'holdout'")
    error = (holdout.adr - holdout.predicted_adr).abs().median()
    baseline = (
        (
            holdout.adr
            - to_conformed_pandas(bookings)
            .query("ym < '2024' and adr > 0")
            .adr.median()
        )
        .abs()
        .median()
    )
    assert error <= 0.7 * baseline
    assert (estimates.row_role == "missing").sum() == bookings.where(
        "adr IS NULL"
    ).count()
    assert estimates.predicted_adr.between(0, math.inf, inclusive="neither").all()
    metrics = warehouse.read(RATE_QUALITY).first()
    assert (metrics.median_error, metrics.baseline_median_error) == pytest.approx(
        (error, baseline), rel=0.01
    )


def test_rate_estimates_ignore_holdout_rates(spark, warehouse):
    training_rows = [
        {"adr": Decimal(50)},
        {"adr": Decimal(200), "reserved_room_type": "SUITE"},
    ] * 20
    scoring_rows = [
        LATER | {"adr": Decimal(9000)},
        {"adr": None, "reserved_room_type": "SUITE"},
        {"adr": None, "arrival_date_year": 0},
    ]
    holdout_adr, suite_adr, undated_adr = collect_column(
        estimate_rates(warehouse, staged(spark, *training_rows, *scoring_rows)),
        "predicted_adr",
        "psa_row_id",
    )
    assert (holdout_adr, suite_adr, undated_adr) == pytest.approx(
        (50, 200, 50), rel=0.02
    )


def test_clustering_converges_with_low_within_cluster_variance(warehouse, bookings):
    stays = segment_stays(warehouse, bookings).toArrow().to_pandas()
    log_features = np.log1p(stays[list(CLUSTER_FEATURES)].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(stays.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(stays)), stays.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4, 5]
    assert (squared_distances.argmin(axis=1) == stays.segment).mean() >= 0.95
    assert squared_errors.sum() <= 0.6 * (scaled_features.to_numpy() ** 2).sum()
    assert (
        collect_column(warehouse.read(SEGMENT_PROFILES), "stays", "segment")
        == stays.groupby("segment").size().tolist()
    )


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_stays_share_a_segment_with_fewer_distinct_points_than_clusters(
    spark, kinds
):
    stays = [{"lead_time": 100 * kind, "children": None} for kind in range(kinds)] * 5
    segmented_df = cluster_stays(
        staged(spark, *stays, {"adr": None}, {"is_canceled": 1})
    )
    assert (
        sorted(
            row["count"] for row in segmented_df.groupBy("segment").count().collect()
        )
        == [5] * kinds
    )


def test_forecast_beats_prior_year_average_baseline(bookings):
    forecast = forecast_arrivals(bookings).toArrow().to_pandas()
    arrivals = (
        to_conformed_pandas(bookings).query("is_canceled == 0").dropna(subset="hotel")
    )
    hotels = set(arrivals.query("ym < '2024'").hotel)
    actual = (
        arrivals[arrivals.hotel.isin(hotels) & arrivals.ym.str.startswith("2024")]
        .groupby(["hotel", "ym"])
        .size()
    )
    monthly = forecast.groupby("ym")[["actual", "forecast"]].sum()
    baseline = arrivals.ym.str.startswith("2023").sum() / 12
    assert len(forecast) == 12 * len(hotels)
    assert (
        forecast.query("actual > 0").set_index(["hotel", "ym"]).actual.to_dict()
        == actual.to_dict()
    )
    assert (monthly.actual - monthly.forecast).abs().sum() <= 0.7 * (
        monthly.actual - baseline
    ).abs().sum()


def test_forecast_uses_only_historical_data(spark):
    history = [
        {},
        {},
        {"hotel": ""},
        {"hotel": "Ancient", "arrival_date_year": 1000},
        {"hotel": None},
    ]
    future = [LATER] * 9 + [LATER | {"hotel": "New"}]
    without_future, with_future = (
        forecast_arrivals(staged(spark, *rows)).orderBy("hotel", "ym").collect()
        for rows in (history, history + future)
    )
    assert [row.forecast for row in with_future] == pytest.approx(
        [row.forecast for row in without_future]
    )
    assert len(with_future) == 36 and all(0 <= row.forecast < 4 for row in with_future)


def test_rate_index_matches_row_level_fixed_effects_fit(spark):
    edge_case_df = make_df(spark, STAGING, make_edge_case_tables()[STAGED_BOOKINGS])
    rows = (
        to_conformed_pandas(edge_case_df).query("is_canceled == 0 and adr > 0").dropna()
    )
    log_rates, month_effect = np.log(rows.adr), 0
    for _ in range(20):
        room_effect = (
            (log_rates - month_effect)
            .groupby([rows.hotel, rows.reserved_room_type])
            .transform("mean")
        )
        month_effect = (log_rates - room_effect).groupby(rows.ym).transform("mean")
    index = rate_index(edge_case_df).toArrow().to_pandas().set_index("ym")
    assert index.bookings.to_dict() == rows.groupby("ym").size().to_dict()
    assert index.plain_rate.to_dict() == pytest.approx(
        np.exp(log_rates.groupby(rows.ym).mean()).to_dict(), rel=1e-9
    )
    assert index.rate_index.to_dict() == pytest.approx(
        np.exp(month_effect.groupby(rows.ym).mean()).to_dict(), rel=1e-9
    )


def test_rare_combinations_of_common_values_rank_as_top_anomalies(spark):
    expensive = {"hotel": "Palace", "adr": Decimal(900)}
    canceled = {"is_canceled": 1, "reservation_status": "Canceled"}
    anomalies = [{"adr": Decimal(900)}, {"is_canceled": 1}]
    normal_rows = [{}, expensive, canceled, {"children": None}] * 40
    ranked = (
        rank_anomalies(staged(spark, *anomalies, *normal_rows))
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in ranked] == list(range(1, 163))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert {row.psa_row_id: row.main_reason for row in ranked[:2]} == {
        1: "rate",
        2: "status",
    }


def test_outliers_rank_in_top_percentile_even_in_singleton_groups(spark, test_data):
    bookings = read_staged(spark, str(test_data / "sf0.01"))
    typical_df = bookings.where(
        "hotel = 'Resort Hotel' AND is_canceled = 0 AND adults = 2 AND adr BETWEEN 80 AND 150"
    )
    base_row = typical_df.orderBy("psa_row_id").first().asDict()
    extreme_values = {
        "adr": Decimal(999_999),
        "adults": 255,
        "lead_time": 65_535,
        "booking_changes": 255,
    }
    invalid_values = {
        "hotel": "???",
        "reserved_room_type": "ZZZZZ",
        "market_segment": "junk",
    }
    invalid_values |= {"is_canceled": 7, "is_repeated_guest": 9}
    overrides = [
        {},
        extreme_values,
        extreme_values | invalid_values,
        {"adr": Decimal(999_999), "hotel": "Resort Hotl"},
    ]
    injected_df = make_df(
        spark,
        STAGING,
        [
            base_row | override | {"psa_row_id": -n}
            for n, override in enumerate(overrides, 1)
        ],
    )
    ranks = dict(
        rank_anomalies(bookings.union(injected_df))
        .where("psa_row_id < 0")
        .select("psa_row_id", "place")
        .collect()
    )
    assert [ranks[-n] <= bookings.count() / 100 for n in (1, 2, 3, 4)] == [
        False,
        True,
        True,
        True,
    ], ranks
