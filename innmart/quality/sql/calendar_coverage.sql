WITH flat AS (
    -- include reports/flat_mart
), known AS (
    SELECT DISTINCT full_date FROM mart_date WHERE full_date <> DATE '1900-01-01'
)
SELECT count(*) AS dim_date_rows, min(full_date) AS min_date, max(full_date) AS max_date,
       (SELECT coalesce(max(full_date) - min(full_date) + 1 - count(*), 0) FROM known) AS missing_days,
       (SELECT count(*) FROM known ANTI JOIN flat USING (full_date)) AS unused_days,
       (SELECT count(*) FROM flat WHERE full_date = DATE '1900-01-01') AS undated_bookings
FROM mart_date
