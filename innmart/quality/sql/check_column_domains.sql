WITH rules AS (
    SELECT table_name, unnest(names) AS column_name, rule, most FROM (VALUES
        ('mart_booking', ['hotel_key', 'arrival_date_key', 'market_key', 'customer_key', 'booking_attr_key', 'is_canceled'],
         'not_null', NULL),
        ('mart_booking', ['is_canceled', 'stays_weekend_nights', 'stays_week_nights', 'adults', 'children', 'babies'],
         'range', 255),
        ('mart_booking', ['lead_time', 'total_nights'], 'range', 65535),
        ('mart_booking_attr', ['agent', 'company'], 'range', 4294967295),
        ('mart_hotel', ['hotel_code'], 'length', 30),
        ('mart_market', ['market_segment', 'distribution_channel'], 'length', 50),
        ('mart_customer', ['country'], 'length', 10),
        ('mart_customer', ['customer_type'], 'length', 30),
        ('mart_booking_attr', ['meal', 'deposit_type'], 'length', 20),
        ('mart_booking_attr', ['reserved_room_type', 'assigned_room_type'], 'length', 5)
    ) declared(table_name, names, rule, most)
), cells AS (
    FROM (
        SELECT 'mart_booking' AS table_name, COLUMNS(* EXCLUDE (load_ts))::VARCHAR FROM mart_booking
        UNION ALL BY NAME SELECT 'mart_hotel' AS table_name, COLUMNS(* EXCLUDE (load_ts))::VARCHAR FROM mart_hotel
        UNION ALL BY NAME SELECT 'mart_market' AS table_name, COLUMNS(* EXCLUDE (load_ts))::VARCHAR FROM mart_market
        UNION ALL BY NAME SELECT 'mart_customer' AS table_name, COLUMNS(* EXCLUDE (load_ts))::VARCHAR FROM mart_customer
        UNION ALL BY NAME SELECT 'mart_booking_attr' AS table_name, COLUMNS(* EXCLUDE (load_ts))::VARCHAR FROM mart_booking_attr
    )
    UNPIVOT INCLUDE NULLS (value FOR stored_in IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT rules.table_name, column_name, rule,
       count(stored_in) FILTER (CASE rule WHEN 'not_null' THEN value IS NULL
                                          WHEN 'range' THEN TRY_CAST(value AS BIGINT) NOT BETWEEN 0 AND most
                                          ELSE length(value) > most END) AS violations
FROM rules LEFT JOIN cells ON cells.table_name = rules.table_name AND stored_in = column_name
GROUP BY ALL
