WITH flat AS (
    -- include reports/flat_mart
)
SELECT * EXCLUDE (numerator, denominator), (
           -- include reports/exact_ratio
       )::DECIMAL(18,2) AS cancel_pct
FROM (
    SELECT distribution_channel, deposit_type,
           -- include reports/day_bucket
           AS bucket, count(*) AS bookings, sum(is_canceled)::BIGINT AS canceled,
           100 * sum(is_canceled) AS numerator, count(*) AS denominator
    FROM (SELECT *, lead_time AS days FROM flat WHERE has_market AND has_attr AND is_canceled IN (0, 1))
    GROUP BY ALL
)
