WITH flat AS (
    -- include reports/flat_mart
)
SELECT (4 - grouping(hotel_code) - grouping(year) - grouping(quarter_num) - grouping(month_num))::INTEGER AS depth,
       hotel_code, year, quarter_num, month_num, count(*) AS bookings,
       coalesce(sum(est_room_revenue), 0)::DECIMAL(28,4) AS revenue
FROM (
    SELECT *, year(full_date)::INTEGER AS year, quarter(full_date)::INTEGER AS quarter_num, month(full_date)::INTEGER AS month_num
    FROM flat WHERE has_hotel AND has_date
)
GROUP BY ROLLUP (hotel_code, year, quarter_num, month_num)
