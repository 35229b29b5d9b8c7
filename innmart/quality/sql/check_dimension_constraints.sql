WITH calendar AS (
    -- include plans/build_dim_date
), members AS (
    SELECT 'mart_hotel' AS table_name, hotel_key AS member, load_ts, hotel_code AS required FROM mart_hotel
    UNION ALL SELECT 'mart_date', date_key, load_ts, full_date::VARCHAR FROM mart_date
    UNION ALL SELECT 'mart_market', market_key, load_ts, NULL FROM mart_market
    UNION ALL SELECT 'mart_customer', customer_key, load_ts, is_repeated_guest::VARCHAR FROM mart_customer
    UNION ALL SELECT 'mart_booking_attr', booking_attr_key, load_ts, NULL FROM mart_booking_attr
), required_columns(table_name, column_name) AS (
    VALUES ('mart_hotel', 'hotel_code'), ('mart_date', 'full_date'), ('mart_customer', 'is_repeated_guest')
), cells AS (
    SELECT table_name, table_name[6:] || '_key' AS column_name, member::VARCHAR AS value FROM members
    UNION ALL SELECT table_name, 'load_ts', load_ts::VARCHAR FROM members
    UNION ALL SELECT table_name, column_name, required FROM members JOIN required_columns USING (table_name)
    UNION ALL SELECT 'dim_date', column_name, value
              FROM (SELECT COLUMNS(*)::VARCHAR FROM calendar) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), dimensions AS (
    -- include quality/dimension_names
), rules(table_name, column_name, rule, highest) AS (
    SELECT dim, unnest([dim[6:] || '_key', 'load_ts']), 'not_null', NULL FROM dimensions
    UNION ALL SELECT dim, dim[6:] || '_key', 'range', 4294967295 FROM dimensions
    UNION ALL SELECT *, 'not_null', NULL FROM required_columns
    UNION ALL SELECT DISTINCT table_name, column_name, 'not_null', NULL FROM cells WHERE table_name = 'dim_date'
    UNION ALL SELECT 'dim_date', unnest(['month_num', 'day_of_month', 'day_of_week', 'week_of_year', 'quarter_num']),
                     'range', 255
    UNION ALL VALUES ('mart_customer', 'is_repeated_guest', 'range', 255), ('dim_date', 'year', 'range', 65535),
                     ('dim_date', 'month_name', 'length', 10)
)
SELECT table_name, column_name, rule, count(cells.table_name) AS checked_rows,
       count(cells.table_name) FILTER (
           CASE rule WHEN 'not_null' THEN value IS NULL WHEN 'length' THEN length(value) > highest
                     ELSE try_cast(value AS BIGINT) NOT BETWEEN 0 AND highest END
       ) AS violations
FROM rules LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
UNION ALL
SELECT 'dim_date', 'day_of_week', 'weekday', count(*), count(*) FILTER (day_of_week <> isodow(full_date)) FROM calendar
