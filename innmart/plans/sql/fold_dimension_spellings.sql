SELECT column_name, spelling,
       min(spelling) OVER (PARTITION BY column_name, lower(strip_accents(spelling))) AS canonical,
       count(*) AS bookings
FROM staged_bookings UNPIVOT (
    spelling FOR column_name IN (hotel, market_segment, distribution_channel, country, customer_type, meal,
                                 reserved_room_type, assigned_room_type, deposit_type)
)
GROUP BY column_name, spelling
