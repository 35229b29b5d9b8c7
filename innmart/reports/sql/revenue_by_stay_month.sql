WITH nights AS (
    -- include reports/slept_nights
), arrivals AS (
    SELECT hotel_code, strftime(full_date, '%Y-%m') AS ym, sum(adr) AS revenue FROM nights GROUP BY ALL
), stays AS (
    SELECT hotel_code, strftime(night, '%Y-%m') AS ym, count(*) AS room_nights,
           coalesce(sum(adr), 0)::DECIMAL(28,4) AS stay_revenue
    FROM nights GROUP BY ALL
)
SELECT stays.*, coalesce(revenue, 0)::DECIMAL(28,4) AS arrival_revenue FROM stays LEFT JOIN arrivals USING (hotel_code, ym)
