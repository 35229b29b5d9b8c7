WITH staged_bookings AS (
    -- include plans/stage_csv_exports
)
SELECT
    -- include plans/silver_columns
FROM (
    -- include plans/conformed
)
