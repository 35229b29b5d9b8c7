"""Table definitions for the source feeds and the staging, silver and fact layers."""

from dataclasses import dataclass, replace

from innmart.model.fields import (
    BOOKING_FIELDS,
    LOAD_TS,
    Field,
    booking_fields,
    key,
    large_count_field,
    small_count_field,
)


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. If `fields` is empty, the schema is inferred from the DataFrame being written.

    If the input lacks the table's `key` column, surrogate keys are generated on write.

    The physical layout takes the place of indexes. `folders` lists the partition columns, for partition pruning.
    Rows are sorted by the `order` expressions, so filters on them can skip files, row groups and pages.
    The `searched` columns get Bloom filters, so point lookups skip row groups that do not contain the value.
    For each batch, the warehouse records the maximum of `key` and of each foreign key in `references`.
    """

    name: str
    fields: tuple[Field, ...] = ()
    key: str | None = None
    folders: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    searched: tuple[str, ...] = ()
    references: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.dtype}" for field in self.fields)


EXPORT_LINES = Table(
    "export_lines",
    (
        key("line_id"),
        key("file_id"),
        Field("line_no", "int"),
        Field("raw_line", "string"),
        Field("received_ts", "timestamp"),
    ),
)

ESCAPED_LINES = replace(EXPORT_LINES, name="escaped_export_lines")

CORRECTED_COLUMNS = (
    "is_canceled",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adr",
)

CORRECTIONS = Table(
    "booking_corrections",
    (
        key("correction_id"),
        key("psa_row_id"),
        Field("is_deleted", "boolean"),
        *booking_fields(*CORRECTED_COLUMNS),
        Field("changed_ts", "timestamp"),
        Field("received_ts", "timestamp"),
    ),
)

STAGING = Table(
    "psa_hotel_bookings",
    (key("psa_row_id"), *BOOKING_FIELDS, LOAD_TS),
    key="psa_row_id",
)

SILVER = Table(
    "dwh_hotel_bookings",
    (
        key("dwh_row_id"),
        *booking_fields("hotel", "is_canceled", "lead_time"),
        Field("arrival_date", "date"),
        *booking_fields("arrival_date_year"),
        small_count_field("arrival_date_month"),
        *booking_fields(
            "arrival_date_day_of_month",
            "stays_in_weekend_nights",
            "stays_in_week_nights",
        ),
        large_count_field("total_nights"),
        *booking_fields(
            "adults",
            "children",
            "babies",
            "meal",
            "country",
            "market_segment",
            "distribution_channel",
        ),
        *booking_fields(
            "is_repeated_guest",
            "reserved_room_type",
            "assigned_room_type",
            "deposit_type",
        ),
        *booking_fields(
            "agent", "company", "customer_type", "adr", "reservation_status"
        ),
        Field("reservation_status_date", "date"),
        LOAD_TS,
    ),
    key="dwh_row_id",
    order=("year(arrival_date)", "hotel", "arrival_date"),
)

FACT_KEYS = (
    "hotel_key",
    "arrival_date_key",
    "market_key",
    "customer_key",
    "booking_attr_key",
)

MEASURE_FIELDS = (
    *booking_fields("is_canceled", "lead_time"),
    small_count_field("stays_weekend_nights"),
    small_count_field("stays_week_nights"),
    large_count_field("total_nights"),
    *booking_fields("adults", "children", "babies", "adr"),
    Field("est_room_revenue", "decimal(14,4)"),
)
MEASURES = tuple(field.name for field in MEASURE_FIELDS)

FACT = Table(
    "fact_booking",
    (key("booking_key"), *map(key, FACT_KEYS), *MEASURE_FIELDS, LOAD_TS),
    key="booking_key",
    folders=("hotel_key",),
    order=("hotel_key", "is_canceled", "arrival_date_key"),
    searched=("market_key", "customer_key", "booking_attr_key"),
    references=FACT_KEYS,
)

# The fact table plus the staging row ID, for loads that require row-level lineage.
FACT_WITH_LINEAGE = replace(FACT, fields=(*FACT.fields, Field("psa_row_id", "bigint")))
