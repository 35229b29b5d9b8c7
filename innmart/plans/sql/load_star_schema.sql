WITH bookings AS (
    -- include plans/conformed
), kept AS (
    SELECT * FROM bookings WHERE NOT
    -- include plans/is_dropped
), twins AS (
    SELECT * REPLACE (if(customer_type IS NULL, '', NULL) AS customer_type) FROM kept WHERE coalesce(customer_type, '') = ''
)
SELECT
    -- include plans/resolved_columns
FROM (
    SELECT * FROM kept
    UNION ALL
    SELECT * FROM twins SEMI JOIN bookings other
        ON other.country = twins.country AND other.is_repeated_guest = twins.is_repeated_guest
        AND other.customer_type IS NOT DISTINCT FROM twins.customer_type
)
