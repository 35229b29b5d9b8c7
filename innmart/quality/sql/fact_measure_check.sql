SELECT count(*) AS fact_rows,
       nullif(count(total_nights), 0) - count(*) FILTER (total_nights = nights) AS bad_total,
       nullif(count(est_room_revenue), 0) - count(*) FILTER (est_room_revenue = revenue) AS bad_revenue,
       count(*) - count(total_nights) AS null_total,
       count(*) - count(est_room_revenue) AS null_revenue
FROM (
    SELECT *, coalesce(stays_weekend_nights::INTEGER, 0) + coalesce(stays_week_nights, 0) AS nights,
           if(is_canceled = 1, 0, coalesce(adr::DECIMAL(28,4) * total_nights, 0)) AS revenue
    FROM mart_booking
)
