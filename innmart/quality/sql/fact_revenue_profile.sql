SELECT is_canceled, count(*) AS bookings, sum(est_room_revenue)::DECIMAL(24,2) AS revenue FROM mart_booking GROUP BY ALL
