SELECT * FROM (
    -- include reports/resort_bookings
)
WHERE is_canceled = 0
