WITH conformed AS (
    -- include plans/conformed
)
SELECT psa_row_id, 'arrival_date' AS field_name,
       arrival_date_year || '-' || arrival_date_month || '-' || arrival_date_day_of_month AS bad_value
FROM conformed
WHERE arrival_date IS NULL AND bad_value IS NOT NULL
UNION ALL
SELECT psa_row_id, 'reservation_status_date', staged.reservation_status_date
FROM staged_bookings staged JOIN conformed USING (psa_row_id)
WHERE staged.reservation_status_date IS NOT NULL AND conformed.reservation_status_date IS NULL
