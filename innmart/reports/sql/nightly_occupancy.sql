SELECT hotel_code, night, count(*) AS rooms, sum(list_sum([0, adults, children, babies]))::BIGINT AS guests,
       coalesce(sum(adr), 0)::DECIMAL(28,4) AS revenue
FROM (
    -- include reports/slept_nights
)
GROUP BY ALL
