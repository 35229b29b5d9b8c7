WITH members AS (
    -- include quality/all_members
)
SELECT * FROM (
    SELECT 'mart_booking' AS table_name, 'primary' AS key_kind, booking_key AS first_key, count(*) AS copies
    FROM mart_booking GROUP BY booking_key
    UNION ALL
    SELECT dim, 'primary', member, count(*) FROM members GROUP BY dim, member
    UNION ALL
    SELECT dim, 'natural', min(member), count(*) FROM members
    WHERE list_count(natural_key) = len(natural_key) GROUP BY dim, natural_key
)
WHERE copies > 1
