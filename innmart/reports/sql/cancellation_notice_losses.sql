WITH bookings AS (
    -- include plans/conformed
)
SELECT hotel, deposit_type,
       -- include reports/day_bucket
       AS bucket, count(*) AS bookings, sum(total_nights)::BIGINT AS lost_nights,
       coalesce(sum(adr * total_nights), 0)::DECIMAL(28,4) AS lost_revenue
FROM (SELECT *, arrival_date - reservation_status_date AS days FROM bookings WHERE is_canceled = 1)
GROUP BY ALL
