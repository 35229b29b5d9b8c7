SELECT country, customer_type, is_repeated_guest FROM staged_bookings GROUP BY ALL
