WITH layout AS (
    -- include plans/export_layout
), rules AS (
    SELECT *, unnest(CASE kind WHEN 'text' THEN ['length'] WHEN 'flag' THEN ['not_null', 'range'] ELSE ['range'] END) AS rule
    FROM layout WHERE kind <> 'rate'
), cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (psa_row_id, load_ts))::VARCHAR FROM staged_bookings)
    UNPIVOT INCLUDE NULLS (value FOR stored_in IN (COLUMNS(*)))
)
SELECT column_name, rule,
       count(stored_in) FILTER (CASE rule WHEN 'not_null' THEN value IS NULL
                                          WHEN 'range' THEN TRY_CAST(value AS BIGINT) NOT BETWEEN low AND high
                                          ELSE length(value) > high END) AS violations
FROM rules LEFT JOIN cells ON stored_in = column_name
GROUP BY ALL
UNION ALL SELECT 'psa_row_id', 'not_null', count(*) - count(psa_row_id) FROM staged_bookings
UNION ALL SELECT 'psa_row_id', 'unique', count(psa_row_id) - count(DISTINCT psa_row_id) FROM staged_bookings
