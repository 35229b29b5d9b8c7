WITH batched AS (
    SELECT *, strftime(make_timestamp(epoch_us(load_ts)), '%Y-%m') AS batch FROM mart_booking
)
SELECT batch, hotel_key, batch < (SELECT max(batch) FROM batched) AS already_loaded, count(*) AS fact_rows,
       count(DISTINCT booking_key) AS distinct_keys, coalesce(sum(est_room_revenue), 0)::DECIMAL(28,4) AS revenue
FROM batched
GROUP BY batch, hotel_key
