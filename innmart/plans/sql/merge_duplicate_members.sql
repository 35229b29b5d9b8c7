WITH hotels AS (
    SELECT hotel_key AS old, min(hotel_key) OVER (PARTITION BY hotel_code) AS new FROM mart_hotel
), dates AS (
    SELECT date_key AS old, min(date_key) OVER (PARTITION BY full_date) AS new FROM mart_date
), markets AS (
    SELECT market_key AS old, min(market_key) OVER (PARTITION BY market_segment, distribution_channel) AS new FROM mart_market
), customers AS (
    SELECT customer_key AS old, min(customer_key) OVER (PARTITION BY country, customer_type, is_repeated_guest) AS new
    FROM mart_customer
), attrs AS (
    SELECT booking_attr_key AS old,
           min(booking_attr_key) OVER (PARTITION BY meal, reserved_room_type, assigned_room_type, deposit_type, agent, company) AS new
    FROM mart_booking_attr
)
SELECT DISTINCT booking_key, coalesce(h.new, hotel_key) AS hotel_key, coalesce(d.new, arrival_date_key) AS arrival_date_key,
       coalesce(m.new, market_key) AS market_key, coalesce(c.new, customer_key) AS customer_key,
       coalesce(a.new, booking_attr_key) AS booking_attr_key,
       len(list_filter([h.new < h.old, d.new < d.old, m.new < m.old, c.new < c.old, a.new < a.old],
                       lambda changed: changed))::INTEGER AS changed_keys
FROM mart_booking
LEFT JOIN hotels h ON h.old = hotel_key
LEFT JOIN dates d ON d.old = arrival_date_key
LEFT JOIN markets m ON m.old = market_key
LEFT JOIN customers c ON c.old = customer_key
LEFT JOIN attrs a ON a.old = booking_attr_key
