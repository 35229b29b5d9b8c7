WITH flat AS (
    -- include reports/flat_mart
), pairs AS (
    SELECT hotel_code, reserved_room_type, assigned_room_type, count(*) AS bookings,
           coalesce(sum(total_nights), 0)::BIGINT AS room_nights
    FROM flat WHERE is_canceled = 0 AND has_hotel AND (reserved_room_type || assigned_room_type) IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (numerator, denominator), (
           -- include reports/exact_ratio
       )::DECIMAL(18,2) AS share_pct
FROM (SELECT *, 100 * bookings AS numerator, sum(bookings) OVER (PARTITION BY hotel_code, reserved_room_type) AS denominator FROM pairs)
