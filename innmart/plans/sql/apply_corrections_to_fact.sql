WITH latest AS (
    -- include streaming/stream_upsert_corrections
), loaded AS (
    SELECT *, row_number() OVER (ORDER BY psa_row_id) AS booking_key FROM (
        -- include plans/load_star_schema_lossless
    )
), standing AS (
    SELECT *, NULL::BIGINT AS correction_id FROM loaded ANTI JOIN latest USING (psa_row_id)
    UNION ALL
    SELECT loaded.* REPLACE (c.is_canceled AS is_canceled, c.stays_in_weekend_nights AS stays_weekend_nights,
                             c.stays_in_week_nights AS stays_week_nights, c.adr AS adr), correction_id
    FROM loaded JOIN latest c USING (psa_row_id)
    WHERE NOT is_deleted
)
SELECT psa_row_id, booking_key, correction_id, hotel_code, full_date, distribution_channel, country, agent, is_canceled,
       lead_time, stays_weekend_nights, stays_week_nights, nights AS total_nights, adults, children, babies, adr,
       if(is_canceled = 1 OR adr IS NULL, 0, adr * nights)::DECIMAL(14,4) AS est_room_revenue
FROM (SELECT *, (coalesce(stays_weekend_nights, 0) + coalesce(stays_week_nights, 0))::INTEGER AS nights FROM standing)
