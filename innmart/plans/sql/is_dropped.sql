(hotel || market_segment || distribution_channel || country || meal || reserved_room_type || assigned_room_type
 || deposit_type) IS NULL
