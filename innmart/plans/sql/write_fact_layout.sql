SELECT hotel_key, is_canceled, count(*) AS bookings, min(arrival_date_key) AS min_date_key,
       max(arrival_date_key) AS max_date_key, coalesce(sum(est_room_revenue), 0)::DECIMAL(28,4) AS revenue
FROM mart_booking
GROUP BY ALL
