SELECT psa_row_id, (row_number() OVER versions - 1)::INTEGER AS version, correction_id, changed_ts AS valid_from,
       lead(changed_ts) OVER versions AS valid_to, is_deleted, is_canceled, adr
FROM (
    SELECT psa_row_id, false AS is_deleted, is_canceled, adr FROM staged_bookings
    UNION ALL BY NAME
    SELECT DISTINCT * FROM booking_corrections SEMI JOIN staged_bookings USING (psa_row_id)
)
WINDOW versions AS (PARTITION BY psa_row_id ORDER BY changed_ts NULLS FIRST, correction_id)
