"""The five dimensions of the star schema."""

from dataclasses import dataclass

from innmart.model.fields import (
    LOAD_TS,
    Field,
    booking_fields,
    key,
    large_count_field,
    small_count_field,
    text,
)
from innmart.model.tables import Table

# Downstream consumers expect surrogate keys to be unsigned 32-bit integers.
MEMBER_KEY_BOUNDS = (0, 4_294_967_295)


@dataclass(frozen=True)
class Dimension:
    """A dimension with natural key `natural` and surrogate key `key`, which the fact table references as `fact_key`."""

    subject: str
    fact_key: str
    natural_fields: tuple[Field, ...]
    attributes: tuple[Field, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.subject}_key"

    @property
    def natural(self) -> list[str]:
        return [field.name for field in self.natural_fields]

    @property
    def table(self) -> Table:
        fields = (key(self.key), *self.natural_fields, *self.attributes, LOAD_TS)
        return Table(f"dim_{self.subject}", fields, key=self.key)


HOTEL = Dimension("hotel", "hotel_key", (text("hotel_code", 30),))

DATE = Dimension(
    "date",
    "arrival_date_key",
    (Field("full_date", "date"),),
    attributes=(
        large_count_field("year"),
        small_count_field("month_num"),
        text("month_name", 10),
        small_count_field("day_of_month"),
        small_count_field("day_of_week"),
        small_count_field("week_of_year"),
        small_count_field("quarter_num"),
    ),
)

MARKET = Dimension(
    "market", "market_key", booking_fields("market_segment", "distribution_channel")
)

CUSTOMER = Dimension(
    "customer",
    "customer_key",
    booking_fields("country", "customer_type", "is_repeated_guest"),
)

# The only dimension that grows with booking volume, because it includes agent and company IDs.
BOOKING_ATTR = Dimension(
    "booking_attr",
    "booking_attr_key",
    booking_fields(
        "meal",
        "reserved_room_type",
        "assigned_room_type",
        "deposit_type",
        "agent",
        "company",
    ),
)

DIMENSIONS = (HOTEL, DATE, MARKET, CUSTOMER, BOOKING_ATTR)
NATURAL_COLUMNS = tuple(name for dimension in DIMENSIONS for name in dimension.natural)
