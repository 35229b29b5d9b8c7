SELECT * EXCLUDE (is_canceled, lead_time, stays_weekend_nights, stays_week_nights, total_nights, adults, children, babies, adr)
FROM (
    -- include plans/load_star_schema_lossless
)
