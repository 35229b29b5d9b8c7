-- The members of all dimensions, each natural key as a list of texts.
SELECT 'mart_hotel' AS dim, hotel_key AS member, [hotel_code] AS natural_key FROM mart_hotel
UNION ALL SELECT 'mart_date', date_key, [full_date::VARCHAR] FROM mart_date
UNION ALL SELECT 'mart_market', market_key, [market_segment, distribution_channel] FROM mart_market
UNION ALL SELECT 'mart_customer', customer_key, [country, customer_type, is_repeated_guest::VARCHAR] FROM mart_customer
UNION ALL SELECT 'mart_booking_attr', booking_attr_key,
                 [meal, reserved_room_type, assigned_room_type, deposit_type, agent::VARCHAR, company::VARCHAR]
          FROM mart_booking_attr
