SELECT make_timestamp(epoch_us(load_ts))::DATE AS load_day, count(*) AS psa_rows, count(*) - count(children) AS null_children,
       count(*) - count(nullif(agent, 0)) AS null_agent, count(*) - count(nullif(company, 0)) AS null_company,
       count(*) FILTER (
           -- include plans/is_dropped
       ) AS unloadable
FROM staged_bookings
GROUP BY load_day
