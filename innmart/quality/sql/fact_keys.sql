-- Each key of each fact row.
SELECT key_column, member FROM mart_booking
UNPIVOT INCLUDE NULLS (member FOR key_column IN (hotel_key, arrival_date_key, market_key, customer_key, booking_attr_key))
