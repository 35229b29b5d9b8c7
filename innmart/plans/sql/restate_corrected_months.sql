WITH bookings AS (
    -- include plans/conformed
), merged AS (
    -- include plans/merge_corrections
)
SELECT b.hotel, coalesce(strftime(arrival_date, '%Y-%m'), '1900-01') AS ym,
       count(*) AS bookings_before, sum(revenue)::DECIMAL(28,4) AS revenue_before, count(m.psa_row_id) AS bookings_after,
       coalesce(sum(m.adr * (coalesce(m.stays_in_weekend_nights, 0) + coalesce(m.stays_in_week_nights, 0)))
                FILTER (m.is_canceled <> 1), 0)::DECIMAL(28,4) AS revenue_after,
       bool_or(m.psa_row_id IS NULL OR correction_id IS NOT NULL) AS restated
FROM bookings b LEFT JOIN merged m ON b.psa_row_id = m.psa_row_id
GROUP BY ALL
