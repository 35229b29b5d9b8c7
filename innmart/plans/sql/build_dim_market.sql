SELECT market_segment, distribution_channel FROM staged_bookings GROUP BY ALL
