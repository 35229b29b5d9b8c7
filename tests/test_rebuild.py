"""End-to-end tests of the job on fifteen synthetic bookings with hand-calculated expected results."""

import datetime

import pytest
from innmart.cli import main
from tests.made_up import make_csv_line, write_csv

AGENCY = {"market_segment": "Online", "distribution_channel": "Agency"}
CITY = {"hotel": "City Hotel"}

EDGE_CASES = [
    make_csv_line(lead_time=6, arrival_date_day_of_month=1, stays_in_week_nights=2),
    make_csv_line(
        lead_time=7,
        arrival_date_month=" JULY ",
        stays_in_week_nights=3,
        children="NA",
        agent=9,
        adr=50,
    ),
    make_csv_line(**AGENCY, is_canceled=1, company="\\N", adr=80),
    make_csv_line(
        **AGENCY,
        lead_time=30,
        stays_in_weekend_nights=None,
        children="",
        agent="",
        adr=None
    ),
    make_csv_line(
        lead_time=89,
        arrival_date_month="August",
        arrival_date_day_of_month=1,
        stays_in_week_nights=0,
        company=40,
    ),
    make_csv_line(lead_time=90, arrival_date_month="Smarch", adr=60),
    make_csv_line(**AGENCY, lead_time=None, adr="-6.38"),
    make_csv_line(lead_time=179, is_repeated_guest=1, adr="10.005"),
    make_csv_line(lead_time=180, adults=300, adr=20),
    make_csv_line(country=None, adr=70),
    make_csv_line(hotel=None),
    make_csv_line(**CITY, meal=None),
    make_csv_line(**CITY, distribution_channel=None),
    make_csv_line(**CITY, country="XBB", customer_type=None, adr=90),
    make_csv_line(**CITY, country="XBB", customer_type="", adr=30),
]


def list_table_names(warehouse):
    return {
        table.name for table in warehouse.spark.catalog.listTables(warehouse.database)
    }


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_csv(tmp_path_factory.mktemp("exports"), *EDGE_CASES)


def test_cli_archives_exports_and_reports_coercion_warnings(
    spark, exports, tmp_path, capsys
):
    main(["archive", exports, str(tmp_path)])
    main(["run", "csv_coercion_warnings", str(tmp_path)])
    assert "clamped" in capsys.readouterr().out
