SELECT hotel, count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows, count(*) AS distinct_ids
FROM (
    SELECT hotel, true AS is_old FROM staged_bookings
    UNION ALL
    SELECT hotel, false FROM (
        -- include plans/stage_csv_exports
    )
)
GROUP BY hotel
