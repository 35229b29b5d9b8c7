WITH flat AS (
    -- include reports/flat_mart
)
SELECT grouping(market_segment, distribution_channel, customer_type, is_repeated_guest)::INTEGER AS rolled_up,
       market_segment, distribution_channel, customer_type, is_repeated_guest, count(*) AS bookings,
       count(*) FILTER (is_canceled = 1) AS canceled, coalesce(sum(est_room_revenue), 0)::DECIMAL(28,4) AS revenue
FROM flat
WHERE has_market AND has_customer
GROUP BY CUBE (market_segment, distribution_channel, customer_type, is_repeated_guest)
HAVING bookings > 0
