SELECT hotel AS hotel_code FROM staged_bookings GROUP BY hotel HAVING hotel IS NOT NULL
