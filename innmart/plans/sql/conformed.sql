-- The staged bookings with real dates, their nights and their revenue.
SELECT * EXCLUDE (month, status_text) REPLACE (
           month AS arrival_date_month,
           CASE WHEN regexp_full_match(status_text, '[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(status_text, '%Y-%m-%d')::DATE END AS reservation_status_date
       ),
       CASE WHEN arrival_date_year BETWEEN 1000 AND 9999
            THEN try(make_date(arrival_date_year, month, arrival_date_day_of_month)) END AS arrival_date,
       (coalesce(stays_in_weekend_nights, 0) + coalesce(stays_in_week_nights, 0))::INTEGER AS total_nights,
       if(is_canceled = 1 OR adr IS NULL, 0, adr * total_nights)::DECIMAL(14,4) AS revenue
FROM (
    SELECT *,
           list_position([lower(monthname(make_date(2000, number, 1))) FOR number IN range(1, 13)],
                         lower(trim(arrival_date_month, ' ')))::SMALLINT AS month,
           trim(reservation_status_date, ' ') AS status_text
    FROM staged_bookings
)
