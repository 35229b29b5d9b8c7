WITH versions AS (
    SELECT psa_row_id, false AS is_deleted, is_canceled, stays_in_weekend_nights, stays_in_week_nights, adr
    FROM staged_bookings
    UNION ALL BY NAME
    SELECT DISTINCT * FROM booking_corrections SEMI JOIN staged_bookings USING (psa_row_id)
), figures AS (
    SELECT *, if(is_deleted, 0, 1) AS standing, if(is_canceled = 1, standing, 0) AS canceled,
           if(is_deleted OR is_canceled = 1 OR adr IS NULL, 0,
              adr * (coalesce(stays_in_weekend_nights, 0) + coalesce(stays_in_week_nights, 0))) AS revenue
    FROM versions
), steps AS (
    SELECT changed_ts, standing - lag(standing) OVER in_turn AS standing, canceled - lag(canceled) OVER in_turn AS canceled,
           revenue - lag(revenue) OVER in_turn AS revenue
    FROM figures
    WINDOW in_turn AS (PARTITION BY psa_row_id ORDER BY changed_ts NULLS FIRST, correction_id)
)
SELECT strftime(make_timestamp(epoch_us(changed_ts)), '%Y-%m') AS ym, count(*) AS corrections,
       sum(standing)::BIGINT AS bookings_change, sum(canceled)::BIGINT AS canceled_change,
       sum(revenue)::DECIMAL(28,4) AS revenue_change
FROM steps
WHERE changed_ts IS NOT NULL
GROUP BY ym
