-- Each hotel's three KPIs from `described`: fact rows with their members' values, `has_market` and `days` of lead.
SELECT hotel_code, kpi, label, (
           -- include reports/exact_ratio
       )::DECIMAL(18,2) AS kpi_value, bookings
FROM (
    SELECT hotel_code, 'adr_month' AS kpi, strftime(full_date, '%Y-%m') AS label,
           sum(adr::DECIMAL(28,4) * total_nights) AS numerator, sum(total_nights) AS denominator, NULL::BIGINT AS bookings
    FROM described WHERE is_canceled = 0 AND full_date IS NOT NULL GROUP BY hotel_code, label
    UNION ALL
    SELECT hotel_code, 'cancel_by_channel', distribution_channel, (100 * sum(is_canceled))::BIGINT, count(is_canceled), count(*)
    FROM described WHERE has_market GROUP BY hotel_code, distribution_channel
    UNION ALL
    SELECT hotel_code, 'leadtime_buckets',
           -- include reports/day_bucket
           AS bucket, NULL, NULL, count(*)
    FROM described WHERE is_canceled = 0 GROUP BY hotel_code, bucket
)
