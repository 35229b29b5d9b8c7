WITH keyed AS (
    SELECT unnest(['market_key', 'customer_key', 'booking_attr_key']) AS key_column,
           unnest([market_key, customer_key, booking_attr_key]) AS member, *
    FROM mart_booking
), ordered AS (
    SELECT key_column, list(member ORDER BY uses, member) AS members
    FROM (SELECT key_column, member, count(*) AS uses FROM keyed WHERE member IS NOT NULL GROUP BY ALL)
    GROUP BY key_column
), probes AS (
    SELECT key_column, unnest(['rarest', 'middle', 'commonest']) AS probe,
           unnest([members[1], members[(len(members) + 1) // 2], members[-1]]) AS member
    FROM ordered
)
SELECT key_column, probe, keyed.* EXCLUDE (key_column, member) FROM probes JOIN keyed USING (key_column, member)
