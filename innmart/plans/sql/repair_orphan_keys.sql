WITH flat AS (
    -- include reports/flat_mart
)
SELECT DISTINCT booking_key, if(has_hotel, hotel_key, -1) AS hotel_key,
       if(has_date, arrival_date_key,
          (SELECT coalesce(min(date_key), -1) FROM mart_date WHERE full_date = DATE '1900-01-01')) AS arrival_date_key,
       if(has_market, market_key, -1) AS market_key, if(has_customer, customer_key, -1) AS customer_key,
       if(has_attr, booking_attr_key, -1) AS booking_attr_key,
       5 - has_hotel::INT - has_date::INT - has_market::INT - has_customer::INT - has_attr::INT AS repaired_keys
FROM flat
WHERE repaired_keys > 0
