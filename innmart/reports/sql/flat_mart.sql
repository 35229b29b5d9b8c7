-- Every fact row with its members' values. A `has_` column tells whether the key has a member.
SELECT f.*, hotel_code, full_date, market_segment, distribution_channel, country, customer_type, is_repeated_guest,
       meal, reserved_room_type, assigned_room_type, deposit_type, agent, company,
       h.hotel_key IS NOT NULL AS has_hotel, d.date_key IS NOT NULL AS has_date, m.market_key IS NOT NULL AS has_market,
       c.customer_key IS NOT NULL AS has_customer, a.booking_attr_key IS NOT NULL AS has_attr,
       has_hotel AND has_date AND full_date <> DATE '1900-01-01' AS is_placed
FROM mart_booking f
LEFT JOIN mart_hotel h ON f.hotel_key = h.hotel_key
LEFT JOIN mart_date d ON f.arrival_date_key = d.date_key
LEFT JOIN mart_market m ON f.market_key = m.market_key
LEFT JOIN mart_customer c ON f.customer_key = c.customer_key
LEFT JOIN mart_booking_attr a ON f.booking_attr_key = a.booking_attr_key
