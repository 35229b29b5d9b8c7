"""Booking field definitions, with their data types and value constraints."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Field:
    """A column and its constraints: `bounds` are inclusive and `length` is measured in code points.

    A required booking field defaults to 0 when its value is missing from the export.
    """

    name: str
    dtype: str
    required: bool = False
    bounds: tuple[int, int] | tuple[Decimal, Decimal] | None = None
    scale: int = 0
    length: int | None = None

    @property
    def is_text(self) -> bool:
        return self.dtype == "string"


def text(name: str, length: int) -> Field:
    return Field(name, "string", length=length)


def small_count_field(name: str) -> Field:
    return Field(name, "smallint", bounds=(0, 255))


def large_count_field(name: str) -> Field:
    return Field(name, "int", bounds=(0, 65_535))


def flag_field(name: str) -> Field:
    """Define a 0/1 flag field. Larger values, up to 255, are stored unchanged."""
    return Field(name, "smallint", required=True, bounds=(0, 255))


def account_id_field(name: str) -> Field:
    """Define a field for a travel agent or company ID."""
    return Field(name, "bigint", bounds=(0, 4_294_967_295))


def key(name: str) -> Field:
    return Field(name, "bigint", required=True)


def row_count_fields(*names: str) -> tuple[Field, ...]:
    """Define a row count field for each name."""
    return tuple(Field(name, "bigint") for name in names)


MAX_ADR = Decimal("999999.9999")

# The booking export schema, in file column order.
BOOKING_FIELDS = (
    text("hotel", 30),
    flag_field("is_canceled"),
    large_count_field("lead_time"),
    large_count_field("arrival_date_year"),
    text("arrival_date_month", 15),
    small_count_field("arrival_date_week_number"),
    small_count_field("arrival_date_day_of_month"),
    small_count_field("stays_in_weekend_nights"),
    small_count_field("stays_in_week_nights"),
    small_count_field("adults"),
    small_count_field("children"),
    small_count_field("babies"),
    text("meal", 20),
    text("country", 10),
    text("market_segment", 50),
    text("distribution_channel", 50),
    flag_field("is_repeated_guest"),
    small_count_field("previous_cancellations"),
    small_count_field("previous_bookings_not_canceled"),
    text("reserved_room_type", 5),
    text("assigned_room_type", 5),
    small_count_field("booking_changes"),
    text("deposit_type", 20),
    account_id_field("agent"),
    account_id_field("company"),
    large_count_field("days_in_waiting_list"),
    text("customer_type", 30),
    Field("adr", "decimal(10,4)", bounds=(-MAX_ADR, MAX_ADR), scale=4),
    small_count_field("required_car_parking_spaces"),
    small_count_field("total_of_special_requests"),
    text("reservation_status", 20),
    text("reservation_status_date", 10),
)

# The only count column that hotels enter as free text.
FREE_TEXT_COUNT_COLUMN = "children"

FIELD_BY_NAME = {field.name: field for field in BOOKING_FIELDS}
FIELD_NAMES = tuple(FIELD_BY_NAME)
LOAD_TS = Field("load_ts", "timestamp")


def booking_fields(*names: str) -> tuple[Field, ...]:
    """Look up booking fields by name, for tables that reuse them unchanged."""
    return tuple(FIELD_BY_NAME[name] for name in names)
