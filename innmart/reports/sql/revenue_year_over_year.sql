WITH flat AS (
    -- include reports/flat_mart
), months AS (
    SELECT hotel_code, year(full_date)::INTEGER AS year, month(full_date)::INTEGER AS month_num,
           coalesce(sum(est_room_revenue), 0)::DECIMAL(28,4) AS revenue
    FROM flat WHERE is_placed AND is_canceled = 0 GROUP BY ALL
)
SELECT hotel_code, year, month_num, revenue,
       (sum(revenue) OVER (PARTITION BY hotel_code, year ORDER BY month_num))::DECIMAL(28,4) AS ytd_revenue,
       denominator AS prior_revenue,
       CASE WHEN denominator > 0 THEN
           -- include reports/exact_ratio
       END::DECIMAL(24,2) AS growth_pct
FROM (
    SELECT now.*, 100 * (now.revenue - prior.revenue) AS numerator, prior.revenue AS denominator
    FROM months now
    LEFT JOIN months prior ON prior.hotel_code = now.hotel_code AND prior.year = now.year - 1 AND prior.month_num = now.month_num
)
