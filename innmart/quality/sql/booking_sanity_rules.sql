WITH bookings AS (
    -- include plans/conformed
)
SELECT psa_row_id, 'negative_rate' AS rule FROM bookings WHERE adr < 0
UNION ALL SELECT psa_row_id, 'flag_not_binary' FROM bookings WHERE is_canceled NOT IN (0, 1) OR is_repeated_guest NOT IN (0, 1)
UNION ALL SELECT psa_row_id, 'no_nights' FROM bookings WHERE total_nights = 0
UNION ALL SELECT psa_row_id, 'no_guests' FROM bookings WHERE list_sum([0, adults, children, babies]) = 0
UNION ALL SELECT psa_row_id, 'week_mismatch' FROM bookings WHERE arrival_date_week_number <> week(arrival_date)
