WITH staged_bookings AS (
    -- include plans/stage_csv_exports
), earlier AS (
    -- include reports/flat_mart
), added AS (
    SELECT true AS has_market,
        -- include plans/resolved_columns
    FROM (
        -- include plans/conformed
    )
), described AS (
    SELECT *, coalesce(lead_time, 180) AS days
    FROM (FROM earlier UNION ALL BY NAME FROM added)
    WHERE hotel_code = 'Resort Hotel'
)
SELECT * EXCLUDE (hotel_code) FROM (
    -- include reports/stacked_kpis
)
