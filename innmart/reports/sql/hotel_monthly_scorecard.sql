WITH flat AS (
    -- include reports/flat_mart
)
SELECT * EXCLUDE (numerator, denominator), (
           -- include reports/exact_ratio
       )::DECIMAL(18,2) AS adr
FROM (
    SELECT hotel_code, strftime(full_date, '%Y-%m') AS ym, count(*) AS bookings, count(*) FILTER (is_canceled = 1) AS canceled,
           coalesce(sum(total_nights) FILTER (is_canceled = 0), 0)::BIGINT AS room_nights,
           coalesce(sum(est_room_revenue), 0)::DECIMAL(28,4) AS revenue,
           sum(adr::DECIMAL(28,4) * total_nights) FILTER (is_canceled = 0) AS numerator,
           sum(total_nights) FILTER (is_canceled = 0 AND adr IS NOT NULL) AS denominator
    FROM flat WHERE is_placed GROUP BY ALL
)
