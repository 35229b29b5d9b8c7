WITH decided AS (
    SELECT is_canceled, [market_segment, distribution_channel, customer_type, deposit_type, meal, country] AS attributes
    FROM staged_bookings WHERE is_canceled IN (0, 1)
), patterns AS (
    SELECT list_transform(attributes, lambda value, place: if(subset >> (place - 1) & 1 = 1, value, NULL)) AS pattern,
           count(*) AS bookings, sum(is_canceled) AS canceled
    FROM (SELECT *, unnest(range(1, 64)) AS subset FROM decided)
    WHERE list_count(pattern) = bit_count(subset)
    GROUP BY pattern
)
SELECT pattern[1] AS market_segment, pattern[2] AS distribution_channel, pattern[3] AS customer_type,
       pattern[4] AS deposit_type, pattern[5] AS meal, pattern[6] AS country, bookings, canceled::BIGINT AS canceled,
       (canceled * all_bookings)::DOUBLE / (bookings * all_canceled)::DOUBLE AS lift
FROM (SELECT *, (SELECT count(*) FROM decided) AS all_bookings, (SELECT sum(is_canceled) FROM decided) AS all_canceled FROM patterns)
WHERE 100 * bookings >= all_bookings AND canceled > 0 AND 4 * canceled * all_bookings >= 5 * bookings * all_canceled
