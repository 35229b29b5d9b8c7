WITH known AS (
    SELECT full_date FROM mart_date
    UNION ALL
    SELECT arrival_date FROM (
        -- include plans/conformed
    )
), days AS (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM known WHERE full_date <> DATE '1900-01-01'
    UNION
    SELECT DATE '1900-01-01'
)
SELECT full_date, min(date_key) AS stored_key, isodow(full_date)::SMALLINT AS day_of_week,
       week(full_date)::SMALLINT AS week_of_year, quarter(full_date)::SMALLINT AS quarter_num
FROM days LEFT JOIN mart_date USING (full_date)
GROUP BY full_date
