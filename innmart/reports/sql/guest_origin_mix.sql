WITH flat AS (
    -- include reports/flat_mart
), countries AS (
    SELECT year(full_date)::INTEGER AS year, country, count(*) AS bookings,
           count(*) FILTER (is_repeated_guest = 1) AS repeat_bookings,
           count(*) FILTER (children > 0 OR babies > 0) AS family_bookings, count(DISTINCT hotel_code) AS hotels,
           coalesce(sum(est_room_revenue), 0)::DECIMAL(28,4) AS revenue
    FROM flat WHERE is_placed AND has_customer AND is_canceled = 0 GROUP BY ALL
)
SELECT * EXCLUDE (numerator, denominator), (
           -- include reports/exact_ratio
       )::DECIMAL(18,2) AS share_pct
FROM (SELECT *, 100 * bookings AS numerator, sum(bookings) OVER (PARTITION BY year) AS denominator FROM countries)
