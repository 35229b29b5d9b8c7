WITH bookings AS (
    -- include plans/conformed
)
SELECT count(*) AS dwh_rows, min(arrival_date) AS min_arrival, max(arrival_date) AS max_arrival,
       nullif(count(*), 0) - count(arrival_date) AS null_arrival, max(0)::BIGINT AS bad_total_nights
FROM bookings
