SELECT * FROM mart_booking WHERE hotel_key IN (SELECT hotel_key FROM mart_hotel WHERE hotel_code = 'Resort Hotel')
