WITH bookings AS (
    -- include plans/conformed
)
SELECT psa_row_id, hotel,
       array_to_string(list_where(
           ['hotel', 'market_segment', 'distribution_channel', 'country', 'meal', 'reserved_room_type', 'assigned_room_type',
            'deposit_type'],
           [value IS NULL FOR value IN [hotel, market_segment, distribution_channel, country, meal, reserved_room_type,
                                        assigned_room_type, deposit_type]]
       ), ',') AS null_columns,
       revenue AS lost_revenue
FROM bookings
WHERE
    -- include plans/is_dropped
