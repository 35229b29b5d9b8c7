SELECT * FROM (VALUES
    ('mart_hotel', 'hotel_key'), ('mart_date', 'arrival_date_key'), ('mart_market', 'market_key'),
    ('mart_customer', 'customer_key'), ('mart_booking_attr', 'booking_attr_key')
) names(dim, key_column)
