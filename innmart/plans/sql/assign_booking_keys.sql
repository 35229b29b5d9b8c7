SELECT psa_row_id,
       row_number() OVER (ORDER BY load_ts, psa_row_id) + (SELECT coalesce(max(booking_key), 0) FROM mart_booking) AS booking_key
FROM staged_bookings
