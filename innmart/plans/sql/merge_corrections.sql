WITH latest AS (
    -- include streaming/stream_upsert_corrections
)
SELECT psa_row_id, hotel, is_canceled, stays_in_weekend_nights, stays_in_week_nights, adr, NULL::BIGINT AS correction_id
FROM staged_bookings ANTI JOIN latest USING (psa_row_id)
UNION ALL
SELECT psa_row_id, hotel, c.is_canceled, c.stays_in_weekend_nights, c.stays_in_week_nights, c.adr, correction_id
FROM staged_bookings JOIN latest c USING (psa_row_id)
WHERE NOT is_deleted
