WITH flat AS (
    -- include reports/flat_mart
), batch AS (
    -- include plans/load_star_schema_lossless
)
SELECT hotel_code, year(full_date)::INTEGER AS year, deposit_type, count(booking_key) AS old_rows,
       count(psa_row_id) AS new_rows, coalesce(sum(est_room_revenue), 0)::DECIMAL(28,4) AS revenue
FROM (FROM flat UNION ALL BY NAME FROM batch)
GROUP BY ALL
