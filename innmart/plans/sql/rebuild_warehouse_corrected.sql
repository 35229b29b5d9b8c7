WITH staged_bookings AS (
    -- include plans/stage_csv_exports
), spellings AS (
    -- include plans/fold_dimension_spellings
), described AS (
    SELECT is_canceled, adr, total_nights, lead_time AS days, canonical AS distribution_channel, true AS has_market,
           CASE WHEN adr IS NOT NULL THEN nullif(arrival_date, DATE '1900-01-01') END AS full_date, 'resort' AS hotel_code
    FROM (
        -- include plans/conformed
    )
    LEFT JOIN spellings ON column_name = 'distribution_channel' AND spelling = distribution_channel
    WHERE lower(strip_accents(hotel)) = 'resort hotel'
)
SELECT * EXCLUDE (hotel_code) FROM (
    -- include reports/stacked_kpis
)
