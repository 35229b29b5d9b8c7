WITH flat AS (
    -- include reports/flat_mart
), agents AS (
    SELECT hotel_code, agent, count(*) AS bookings, count(*) FILTER (is_canceled = 1) AS canceled,
           coalesce(sum(est_room_revenue), 0)::DECIMAL(28,4) AS revenue
    FROM flat WHERE has_hotel AND agent <> 0 GROUP BY ALL
)
SELECT hotel_code, (row_number() OVER (PARTITION BY hotel_code ORDER BY revenue DESC, agent))::INTEGER AS place,
       agent, bookings, canceled, revenue,
       CASE WHEN denominator > 0 THEN
           -- include reports/exact_ratio
       END::DECIMAL(18,2) AS share_pct
FROM (SELECT *, 100 * revenue AS numerator, sum(revenue) OVER (PARTITION BY hotel_code) AS denominator FROM agents)
QUALIFY place <= 5
