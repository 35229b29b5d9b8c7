WITH bookings AS (
    -- include plans/conformed
), staged AS (
    SELECT hotel, count(*) AS staged_rows, sum(revenue) AS revenue, count(*) FILTER (
               -- include plans/is_dropped
           ) AS dropped_rows
    FROM bookings GROUP BY hotel
), fact AS (
    SELECT hotel_code, count(*) AS loaded, sum(est_room_revenue) AS revenue FROM (
        -- include plans/load_star_schema
    ) GROUP BY hotel_code
)
SELECT hotel, staged_rows, dropped_rows, coalesce(loaded, 0) - staged_rows + dropped_rows AS doubled_rows,
       coalesce(loaded, 0) AS fact_rows, staged.revenue::DECIMAL(28,4) AS staged_revenue,
       coalesce(fact.revenue, 0)::DECIMAL(28,4) AS fact_revenue
FROM staged LEFT JOIN fact ON hotel_code = hotel
