WITH staged_bookings AS MATERIALIZED (
    -- include plans/staged_by_file
), bookings AS (
    -- include plans/conformed
), faults AS (
    SELECT file_id, CASE WHEN NOT header_ok THEN 'header' WHEN copy_of IS NOT NULL THEN 'resent' END AS reason FROM (
        -- include quality/csv_delivery_audit
    )
)
SELECT file_id, hotel, reason, count(*) AS rows_before, sum(revenue)::DECIMAL(28,4) AS revenue_before,
       if(reason IS NULL, rows_before, 0) AS staged_after, staged_after AS silver_after, staged_after AS fact_after,
       if(reason IS NULL, revenue_before, 0)::DECIMAL(28,4) AS revenue_after
FROM bookings JOIN faults USING (file_id)
GROUP BY file_id, hotel, reason
