WITH days AS (
    SELECT unnest(generate_series(coalesce(min(arrival_date), DATE '2015-01-01'),
                                  coalesce(max(arrival_date), DATE '2017-12-31'), INTERVAL 1 DAY))::DATE AS full_date
    FROM (
        -- include plans/conformed
    )
    UNION
    SELECT DATE '1900-01-01'
)
SELECT full_date, year(full_date)::INTEGER AS year, month(full_date)::SMALLINT AS month_num,
       strftime(full_date, '%b') AS month_name, day(full_date)::SMALLINT AS day_of_month,
       ((full_date - date_trunc('week', make_date(year(full_date), 1, 4))::DATE + 7) // 7)::SMALLINT AS day_of_week,
       week(full_date)::SMALLINT AS week_of_year, quarter(full_date)::SMALLINT AS quarter_num
FROM days
