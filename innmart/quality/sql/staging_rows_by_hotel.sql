SELECT hotel, count(*) AS cnt FROM staged_bookings GROUP BY ALL
