"""Tests that compare sketch estimates and samples with exact results."""

import math

import pandas as pd
import pytest

from innmart.insights import sketches
from innmart.insights.sampling import stratified_sample
from innmart.model.dimensions import BOOKING_ATTR, CUSTOMER, MARKET
from innmart.model.fields import FIELD_NAMES
from innmart.model.tables import STAGING
from innmart.sources.datasets import STAGED_BOOKINGS, read_staged
from tests.compare import get_executed_plan, collect_row_counts
from tests.made_up import make_df, make_edge_case_tables, staged

STRATA = ["hotel", "is_canceled"]


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def bookings(request, spark, test_data):
    if request.param == "odd":
        return make_df(spark, STAGING, make_edge_case_tables()[STAGED_BOOKINGS])
    return read_staged(spark, str(test_data / request.param)).repartition(7)


@pytest.fixture(scope="module")
def exact(bookings) -> pd.DataFrame:
    return bookings.toArrow().to_pandas()


def filter_by_value(pdf: pd.DataFrame, column: str, value) -> pd.DataFrame:
    return pdf[pdf[column].isna() if value is None else pdf[column] == value]


def test_dimension_size_estimates_are_within_tolerance(bookings, exact):
    natural_keys = {
        "bookings": list(FIELD_NAMES),
        **{
            dimension.table.name: dimension.natural
            for dimension in (MARKET, CUSTOMER, BOOKING_ATTR)
        },
    }
    expected_sizes = {
        "dim_hotel": exact.hotel.nunique(),
        **{
            name: len(exact[key].drop_duplicates())
            for name, key in natural_keys.items()
        },
    }
    assert dict(sketches.estimate_dimension_sizes(bookings).collect()) == pytest.approx(
        expected_sizes, rel=0.05, abs=2
    )


def test_same_value_in_different_columns_counts_as_distinct(spark):
    estimates = dict(
        sketches.estimate_dimension_sizes(
            staged(spark, {"agent": 7}, {"company": 7})
        ).collect()
    )
    assert estimates["dim_booking_attr"] == 2


def test_quantiles_are_observed_values_within_rank_tolerance(bookings, exact):
    estimates = sketches.estimate_quantiles(bookings).collect()
    measures = exact[["hotel", "adr", "lead_time"]]
    assert (
        len(estimates)
        == 5 * (measures.groupby("hotel", dropna=False).count() > 0).to_numpy().sum()
    )
    measures_by_hotel = {
        hotel: filter_by_value(measures, "hotel", hotel)
        for hotel in {row.hotel for row in estimates}
    }
    for row in estimates:
        values = measures_by_hotel[row.hotel][row.measure].dropna()
        min_rank = (values < row.estimate).sum() + 1
        max_rank = (values <= row.estimate).sum()
        tolerance = len(values) / 100 + 1
        assert row.value_count == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(values) * row.percentile / 100
            <= max_rank + tolerance
        )


def test_finds_frequent_values_and_excludes_rare_ones(bookings, exact):
    frequent_values = sketches.find_frequent_values(bookings).collect()
    for column in sketches.SKEW_COLUMNS:
        counts = exact[column].dropna().convert_dtypes().astype(str).value_counts()
        estimates = {
            row.key_value: row.estimate
            for row in frequent_values
            if row.column_name == column
        }
        required, allowed = (
            set(counts[counts >= share * len(exact)].index) for share in (0.01, 0.005)
        )
        assert required <= set(estimates) <= allowed
        assert estimates == pytest.approx(
            counts[list(estimates)].to_dict(), abs=0.005 * len(exact)
        )


def test_distinct_agent_estimates_merge_sketches_from_separate_loads(bookings, exact):
    first_load, second_load = (
        sketches.agent_summaries(bookings.where(f"is_canceled {op} 0"))
        for op in ("=", "<>")
    )
    estimates = sketches.estimate_distinct_agents(
        first_load.union(second_load)
    ).collect()
    agent_bookings = exact.loc[exact.agent > 0, ["hotel", "arrival_date_year", "agent"]]
    bookings_by_hotel = {
        hotel: filter_by_value(agent_bookings, "hotel", hotel)
        for hotel in set(agent_bookings.hotel)
    }
    assert len(estimates) == 1 + len(bookings_by_hotel) + len(
        agent_bookings[["hotel", "arrival_date_year"]].drop_duplicates()
    )
    for row in estimates:
        group = agent_bookings if row.scope == "all" else bookings_by_hotel[row.hotel]
        group = (
            filter_by_value(group, "arrival_date_year", row.arrival_date_year)
            if row.scope == "hotel_year"
            else group
        )
        assert row.bookings == len(group)
        assert row.agents == pytest.approx(group.agent.nunique(), rel=0.05, abs=2)


def test_stratified_sample_has_expected_size_and_is_uniform_and_deterministic(
    bookings, exact
):
    sample = stratified_sample(bookings, STRATA)
    assert collect_row_counts(sample) == collect_row_counts(
        stratified_sample(bookings.repartition(3, "adr"), STRATA)
    )
    strata = exact.groupby(STRATA, dropna=False).psa_row_id
    population = exact.assign(rows=strata.transform("size"), place=strata.rank())
    sample_pdf = (
        sample.toArrow()
        .to_pandas()
        .merge(population, on=["psa_row_id", *STRATA], validate="one_to_one")
    )
    assert (
        sample_pdf.groupby(STRATA, dropna=False).size().tolist()
        == strata.size().clip(upper=20).tolist()
    )
    assert (sample_pdf.stratum_rows == sample_pdf.rows).all()
    large_strata = sample_pdf.query("rows > 20")
    assert ((large_strata.place - 0.5) / large_strata.rows).mean() == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(large_strata))
    )


def test_stratified_sample_applies_partial_limit_before_shuffle(bookings):
    assert "row_number(), 20, Partial" in get_executed_plan(
        stratified_sample(bookings, STRATA)
    )
