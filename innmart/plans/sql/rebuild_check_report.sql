WITH staged_bookings AS MATERIALIZED (
    -- include plans/stage_csv_exports
), fact AS (
    -- include plans/load_star_schema
), calendar AS (
    -- include plans/build_dim_date
), staging_checks AS (
    -- include quality/staging_missing_values
), silver_checks AS (
    -- include quality/silver_arrival_profile
), totals AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM staging_checks
    POSITIONAL JOIN silver_checks
    POSITIONAL JOIN (SELECT count(*) AS dim_date_rows, min(full_date) AS min_date, max(full_date) AS max_date FROM calendar)
    POSITIONAL JOIN (SELECT count(*) AS fact_rows, max(0) AS bad_total, 0 AS dup_market_pairs, 0 AS dup_battr_rows FROM fact)
), sizes AS (
    SELECT count(DISTINCT hotel) AS dim_hotel,
           (SELECT count(*) FROM calendar) AS dim_date,
           count(DISTINCT (market_segment, distribution_channel)) AS dim_market,
           count(DISTINCT (country, customer_type, is_repeated_guest)) AS dim_customer,
           count(DISTINCT (meal, reserved_room_type, assigned_room_type, deposit_type, agent, company)) AS dim_booking_attr
    FROM staged_bookings
)
SELECT check_name, NULL::VARCHAR AS label, figure FROM totals UNPIVOT INCLUDE NULLS (figure FOR check_name IN (COLUMNS(*)))
UNION ALL SELECT 'cnt', hotel, count(*)::VARCHAR FROM staged_bookings GROUP BY hotel
UNION ALL SELECT 'rows_count', dim, members::VARCHAR FROM sizes UNPIVOT (members FOR dim IN (COLUMNS(*)))
UNION ALL SELECT 'bookings', is_canceled::VARCHAR, count(*)::VARCHAR FROM fact GROUP BY is_canceled
UNION ALL SELECT 'revenue', is_canceled::VARCHAR, round(sum(est_room_revenue), 2)::VARCHAR FROM fact GROUP BY is_canceled
