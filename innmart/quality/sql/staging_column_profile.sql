WITH layout AS (
    -- include plans/export_layout
), cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (psa_row_id, load_ts))::VARCHAR FROM staged_bookings)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, (SELECT count(*) FROM staged_bookings) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       min(if(kind = 'text', NULL, value)::DECIMAL(24,4)) AS min_number,
       max(if(kind = 'text', NULL, value)::DECIMAL(24,4)) AS max_number,
       if(kind = 'text', count(*) FILTER (value = ''), NULL) AS empty_count,
       if(kind = 'text', max(length(value)), NULL)::INTEGER AS max_length
FROM layout LEFT JOIN cells USING (column_name)
GROUP BY column_name, kind
