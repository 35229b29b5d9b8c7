WITH flat AS (
    -- include reports/flat_mart
)
SELECT DISTINCT ON (booking_key)
       booking_key, year(full_date)::INTEGER AS arrival_year, hotel_code, full_date, market_segment, distribution_channel,
       country, customer_type, is_repeated_guest, meal, reserved_room_type, assigned_room_type, deposit_type, agent, company,
       is_canceled, lead_time, stays_weekend_nights, stays_week_nights, total_nights, adults, children, babies, adr,
       est_room_revenue
FROM flat
