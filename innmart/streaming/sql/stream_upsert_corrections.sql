SELECT DISTINCT ON (psa_row_id)
       psa_row_id, correction_id, changed_ts, is_deleted, is_canceled, stays_in_weekend_nights, stays_in_week_nights, adr
FROM booking_corrections
ORDER BY changed_ts DESC, correction_id DESC
