SELECT *, hotel_key IS NOT NULL AND arrival_date_key IS NOT NULL AND market_key IS NOT NULL
          AND customer_key IS NOT NULL AND booking_attr_key IS NOT NULL AS loaded
FROM (
    SELECT psa_row_id,
           (SELECT min(hotel_key) FROM mart_hotel WHERE hotel_code = b.hotel) AS hotel_key,
           coalesce((SELECT min(date_key) FROM mart_date WHERE full_date = b.arrival_date),
                    (SELECT min(date_key) FROM mart_date WHERE full_date = DATE '1900-01-01')) AS arrival_date_key,
           (SELECT min(market_key) FROM mart_market
            WHERE market_segment = b.market_segment AND distribution_channel = b.distribution_channel) AS market_key,
           (SELECT min(customer_key) FROM mart_customer
            WHERE country = b.country AND is_repeated_guest = b.is_repeated_guest
              AND nullif(customer_type, '') IS NOT DISTINCT FROM nullif(b.customer_type, '')) AS customer_key,
           (SELECT min(booking_attr_key) FROM mart_booking_attr
            WHERE meal = b.meal AND reserved_room_type = b.reserved_room_type
              AND assigned_room_type = b.assigned_room_type AND deposit_type = b.deposit_type
              AND agent IS NOT DISTINCT FROM b.agent AND company IS NOT DISTINCT FROM b.company) AS booking_attr_key,
           revenue AS est_room_revenue
    FROM (
        -- include plans/conformed
    ) b
)
