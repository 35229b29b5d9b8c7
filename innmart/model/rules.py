"""Rules for joining bookings to dimension members."""

from dataclasses import dataclass

from innmart.model.dimensions import NATURAL_COLUMNS


@dataclass(frozen=True)
class MatchingRules:
    """Null handling for dimension joins. A null in a natural key column listed in neither set matches no member."""

    null_matches_null: frozenset[str]
    null_matches_empty: frozenset[str] = frozenset()
    true_weekdays: bool = True


# Legacy rules that existing dashboards were built on. They drop bookings with a null in most join keys, duplicate a
# booking when both a null and an empty customer type exist, and populate `day_of_week` with a week number.
CLASSIC_RULES = MatchingRules(
    null_matches_null=frozenset({"agent", "company"}),
    null_matches_empty=frozenset({"customer_type"}),
    true_weekdays=False,
)

# Null-safe joins: every booking matches exactly one member in each dimension.
LOSSLESS_RULES = MatchingRules(null_matches_null=frozenset(NATURAL_COLUMNS))

# Under the classic rules, a null in any of these staging columns drops the booking from the fact table.
CLASSIC_REQUIRED_COLUMNS = (
    "hotel",
    "market_segment",
    "distribution_channel",
    "country",
    "meal",
    "reserved_room_type",
    "assigned_room_type",
    "deposit_type",
)
