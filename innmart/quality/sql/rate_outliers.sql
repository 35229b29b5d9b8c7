WITH quartiles AS (
    SELECT hotel, reserved_room_type,
           list(adr ORDER BY adr)[ceil(count(*) / 4)::BIGINT] AS q1, list(adr ORDER BY adr)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM staged_bookings WHERE adr IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
)
SELECT psa_row_id, b.hotel, b.reserved_room_type, adr, q1, q3
FROM staged_bookings b
JOIN quartiles q ON b.hotel IS NOT DISTINCT FROM q.hotel AND b.reserved_room_type IS NOT DISTINCT FROM q.reserved_room_type
WHERE greatest(q1 - adr, adr - q3) > 3 * (q3 - q1)
