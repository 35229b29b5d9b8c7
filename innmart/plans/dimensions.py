"""Build dimension tables from bookings and extend them incrementally, preserving existing surrogate keys."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from innmart.model.dimensions import (
    BOOKING_ATTR,
    CUSTOMER,
    DATE,
    DIMENSIONS,
    HOTEL,
    MARKET,
    Dimension,
)
from innmart.model.rules import CLASSIC_RULES, LOSSLESS_RULES, MatchingRules
from innmart.model.tables import Table
from innmart.operators.bookings import conform_bookings, to_star_columns
from innmart.operators.frames import run_concurrently
from innmart.operators.lookup import prefilter_by_keys
from innmart.operators.members import (
    get_required_calendar_days,
    has_true_weekdays,
    extract_natural_keys,
    build_member_rows,
    find_new_natural_keys,
    with_derived_attributes,
)
from innmart.operators.sizes import is_small
from innmart.operators.spellings import spelling_map
from innmart.operators.star import Members
from innmart.sources.datasets import read_mart, read_staged
from innmart.sources.scratch import materialize, create_scratch_warehouse
from innmart.sources.warehouse import (
    BASE_BATCH,
    BATCH_COLUMN,
    Warehouse,
    new_batch_name,
)

SPELLINGS = Table("dimension_spellings")


def build_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    bookings: DataFrame,
    rules: MatchingRules,
) -> DataFrame:
    """Overwrite a dimension with the members found in `bookings`, which must contain its natural key columns."""
    natural_keys = extract_natural_keys(bookings, dimension, rules)
    return warehouse.replace(
        dimension.table, build_member_rows(natural_keys, dimension, rules.true_weekdays)
    )


def build_dimensions(
    warehouse: Warehouse,
    bookings: DataFrame,
    rules: MatchingRules,
    dimensions: tuple[Dimension, ...] = DIMENSIONS,
) -> None:
    """Build dimensions concurrently. Each reads only its own columns, so the total cost is about one scan."""
    run_concurrently(
        warehouse.spark,
        (
            partial(build_dimension, warehouse, dim, bookings, rules)
            for dim in dimensions
        ),
    )


def read_dimensions(warehouse: Warehouse) -> Members:
    """Read all five dimension tables from the warehouse."""
    return {dimension: warehouse.read(dimension.table) for dimension in DIMENSIONS}


def import_dimension(
    warehouse: Warehouse, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Overwrite a dimension with members that already have surrogate keys."""
    return warehouse.replace(
        dimension.table, with_derived_attributes(members, dimension)
    )


def insert_missing_members(
    warehouse: Warehouse, dimension: Dimension, bookings: DataFrame, above: int = 0
) -> DataFrame:
    """Insert the bookings' missing dimension members and return a set of members that covers the bookings.

    New surrogate keys are greater than both `above` and every existing key, and the date dimension stays
    contiguous. The insert is idempotent. For a small batch, a large dimension is scanned but not shuffled.
    """
    existing = warehouse.read(dimension.table)
    required_keys = (
        get_required_calendar_days(bookings, existing)
        if dimension == DATE
        else extract_natural_keys(bookings, dimension, LOSSLESS_RULES)
    )
    if not is_small(existing):
        required_keys = materialize(required_keys)
    missing_keys = find_new_natural_keys(
        required_keys,
        prefilter_by_keys(existing, required_keys, dimension.natural),
        dimension,
    )
    new_members = build_member_rows(
        missing_keys,
        dimension,
        true_weekdays=dimension == DATE and has_true_weekdays(existing),
    )
    warehouse.append(dimension.table, new_members, new_batch_name(), keys_above=above)
    return prefilter_by_keys(
        warehouse.read(dimension.table), required_keys, dimension.natural
    )


def _read_staged_with_star_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_star_columns(conform_bookings(read_staged(spark, data_dir)))


def _build_dimension_from_staged(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return build_dimension(
        create_scratch_warehouse(spark),
        dimension,
        _read_staged_with_star_columns(spark, data_dir),
        CLASSIC_RULES,
    )


def _extend_mart_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Copy a mart dimension and insert the staged bookings' new members. `stored_key` is null for inserted rows."""
    warehouse = create_scratch_warehouse(spark)
    import_dimension(
        warehouse, dimension, read_mart(spark, data_dir).members[dimension]
    )
    insert_missing_members(
        warehouse, dimension, _read_staged_with_star_columns(spark, data_dir)
    )
    stored_key = when(col(BATCH_COLUMN) == BASE_BATCH, col(dimension.key))
    return warehouse.relation(dimension.table.name).withColumn("stored_key", stored_key)


def build_dim_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hotel dimension from the distinct hotels in the staged bookings."""
    return _build_dimension_from_staged(spark, data_dir, HOTEL)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: one row per day from the first arrival to the last, plus the unknown date."""
    return _build_dimension_from_staged(spark, data_dir, DATE)


def build_dim_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market dimension from the distinct pairs of market segment and distribution channel."""
    return _build_dimension_from_staged(spark, data_dir, MARKET)


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the distinct combinations of country, customer type and repeat guest flag."""
    return _build_dimension_from_staged(spark, data_dir, CUSTOMER)


def build_dim_booking_attr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the attribute dimension from the distinct combinations of meal, room types, deposit, agent and company."""
    return _build_dimension_from_staged(spark, data_dir, BOOKING_ATTR)


def fold_dimension_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mapping that normalizes case and accent variants to one canonical dimension value."""
    return create_scratch_warehouse(spark).replace(
        SPELLINGS, spelling_map(read_staged(spark, data_dir))
    )


def insert_new_attr_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new attribute combinations from staging into the mart's dimension, preserving existing keys."""
    extended = _extend_mart_dimension(spark, data_dir, BOOKING_ATTR)
    return extended.select(BOOKING_ATTR.key, "stored_key", *BOOKING_ATTR.natural)


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the mart's date dimension to cover staged arrivals without gaps; return each day with its lowest key."""
    return (
        _extend_mart_dimension(spark, data_dir, DATE)
        .groupBy("full_date", "day_of_week", "week_of_year", "quarter_num")
        .agg(
            F.min("date_key").alias("date_key"), F.min("stored_key").alias("stored_key")
        )
        .select(
            "date_key",
            "full_date",
            "stored_key",
            "day_of_week",
            "week_of_year",
            "quarter_num",
        )
    )
