WITH flat AS (
    -- include reports/flat_mart
), stays AS (
    SELECT * FROM flat WHERE is_placed AND is_canceled = 0 AND adr IS NOT NULL AND total_nights > 0
)
SELECT hotel_code, full_date, arrivals, denominator::BIGINT AS nights_28d, (
           -- include reports/exact_ratio
       )::DECIMAL(18,2) AS adr_28d
FROM (
    SELECT days.*, sum(adr::DECIMAL(28,4) * total_nights) AS numerator, sum(total_nights) AS denominator
    FROM (SELECT hotel_code, full_date, count(*) AS arrivals FROM stays GROUP BY ALL) days
    JOIN stays ON stays.hotel_code = days.hotel_code AND stays.full_date BETWEEN days.full_date - 27 AND days.full_date
    GROUP BY ALL
)
