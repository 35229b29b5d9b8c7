WITH bookings AS (
    -- include plans/conformed
), checks AS (
    SELECT *, lead_time >= days_out AND NOT (
                  is_canceled = 1 AND coalesce(reservation_status_date <= arrival_date - days_out, true)
              ) AS held
    FROM (SELECT *, unnest([0, 7, 30, 90, 180]) AS days_out FROM bookings WHERE lead_time IS NOT NULL AND arrival_date IS NOT NULL)
)
SELECT hotel, strftime(arrival_date, '%Y-%m') AS ym, days_out, count(*) FILTER (held) AS bookings,
       sum(if(held, total_nights, 0))::BIGINT AS room_nights, count(*) FILTER (held AND is_canceled = 1) AS later_canceled
FROM checks
GROUP BY ALL
