SELECT first_row_id, hotel, len(times) AS copies, len(list_distinct(times)) AS loads,
       len([moment FOR moment IN times IF moment > list_min(times)]) AS reloaded_rows
FROM (
    SELECT * EXCLUDE (psa_row_id, load_ts), min(psa_row_id) AS first_row_id, list(load_ts) AS times
    FROM staged_bookings GROUP BY ALL
)
WHERE copies > 1
