WITH staged_bookings AS (
    -- include plans/stage_csv_exports
), described AS (
    SELECT *, true AS has_market, coalesce(lead_time, 180) AS days
    FROM (
        -- include plans/load_star_schema
    )
    WHERE hotel_code = 'Resort Hotel'
)
SELECT * EXCLUDE (hotel_code) FROM (
    -- include reports/stacked_kpis
)
