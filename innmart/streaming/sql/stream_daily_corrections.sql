SELECT hotel, make_timestamp(epoch_us(changed_ts))::DATE AS change_day, count(*) FILTER (NOT is_late) AS on_time,
       count(*) FILTER (is_deleted AND NOT is_late) AS withdrawals, count(*) FILTER (is_late) AS late
FROM (SELECT DISTINCT *, epoch_us(received_ts) - epoch_us(changed_ts) > 168 * 3600000000 AS is_late FROM booking_corrections)
LEFT JOIN staged_bookings USING (psa_row_id)
GROUP BY ALL
