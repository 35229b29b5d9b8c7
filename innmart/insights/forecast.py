"""Forecasts each hotel's monthly arrivals for a calendar year."""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    format_string,
    get,
    lit,
    posexplode,
    when,
)

from innmart.functions.measures import sum_or_zero
from innmart.insights.features import DEFAULT_CUTOFF
from innmart.operators.bookings import with_arrival_date
from innmart.sources.datasets import read_staged
from innmart.sources.scratch import materialize

MONTHS = range(1, 13)

# Exponential decay factor: the weight of each year of history relative to the following year.
YEARLY_DECAY = 0.6

# The hotel group's year-over-year growth is clamped to these bounds because a partial first year inflates it.
GROWTH_BOUNDS = (0.9, 1.1)


def _forecast_group_arrivals(
    history: dict[tuple[int, int], int], year: int
) -> list[float]:
    """Forecast twelve months for all hotels combined by applying growth and seasonality to the latest yearly total."""
    yearly_totals, seasonality = Counter(), Counter()
    last_year = max((past_year for past_year, _ in history), default=year)
    for (past_year, month), arrivals in history.items():
        yearly_totals[past_year] += arrivals
        seasonality[month] += arrivals * YEARLY_DECAY ** (last_year - past_year)
    growth = (
        yearly_totals[last_year] / yearly_totals[last_year - 1]
        if yearly_totals[last_year - 1]
        else 1.0
    )
    forecast_total = yearly_totals[last_year] * min(
        max(growth, GROWTH_BOUNDS[0]), GROWTH_BOUNDS[1]
    )
    return [
        forecast_total * seasonality[month] / (seasonality.total() or 1)
        for month in MONTHS
    ]


def forecast_arrivals(staged: DataFrame, year: int = DEFAULT_CUTOFF.year) -> DataFrame:
    """Return twelve monthly forecasts, with the `actual` arrivals, for each hotel with arrivals before `year`.

    Most hotels are too small to estimate their own seasonality, so the forecast is top-down: the group is
    forecast from its monthly totals, and the result is allocated to hotels by their recency-weighted share.
    """
    monthly = materialize(
        with_arrival_date(staged.where("is_canceled = 0"))
        .groupBy(
            "hotel",
            F.year("arrival_date").alias("year"),
            F.month("arrival_date").alias("month"),
        )
        .agg(count("*").alias("arrivals"))
        .dropna()
    )
    is_past = col("year") < year
    totals = monthly.where(is_past).groupBy("year", "month").sum("arrivals").collect()
    history = {(past_year, month): arrivals for past_year, month, arrivals in totals}
    group_weight = (
        sum(
            arrivals * YEARLY_DECAY ** (year - past_year)
            for (past_year, _), arrivals in history.items()
        )
        or 1
    )

    def sum_actuals(month: int) -> Column:
        return sum_or_zero(
            when((col("year") == year) & (col("month") == month), col("arrivals"))
        )

    weight = when(is_past, col("arrivals") * F.pow(YEARLY_DECAY, year - col("year")))
    return (
        monthly.groupBy("hotel")
        .agg(
            (F.sum(weight) / group_weight).alias("share"),
            array(*map(sum_actuals, MONTHS)).alias("actuals"),
        )
        .where(col("share").isNotNull())
        .select("hotel", "share", posexplode("actuals").alias("index", "actual"))
        .select(
            "hotel",
            format_string(f"{year}-%02d", col("index") + 1).alias("ym"),
            "actual",
            (
                col("share")
                * get(lit(_forecast_group_arrivals(history, year)), "index")
            ).alias("forecast"),
        )
    )


def arrivals_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hotel's monthly arrivals for 2024 from earlier years and return them with the actuals."""
    return forecast_arrivals(read_staged(spark, data_dir))
