SELECT DISTINCT correction_id, psa_row_id, hotel, is_deleted, b.adr AS staged_adr, c.adr AS corrected_adr,
       (epoch_us(changed_ts) - epoch_us(load_ts)) // 1000000 AS delay_seconds
FROM booking_corrections c JOIN staged_bookings b USING (psa_row_id)
WHERE epoch_us(changed_ts) - epoch_us(load_ts) BETWEEN 0 AND 48 * 3600000000
