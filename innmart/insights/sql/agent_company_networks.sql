WITH RECURSIVE links AS (
    SELECT agent, -company AS company, count(*) AS bookings FROM staged_bookings WHERE agent <> 0 AND company <> 0 GROUP BY ALL
), steps AS (
    SELECT agent AS party, company AS neighbour FROM links UNION ALL SELECT company, agent FROM links
), reached(party, origin) AS (
    SELECT DISTINCT agent, agent FROM links
    UNION
    SELECT neighbour, origin FROM reached JOIN steps USING (party)
), parties AS (
    SELECT party, min(origin) AS network_id FROM reached GROUP BY party
)
SELECT if(party > 0, 'agent', 'company') AS party_type, abs(party) AS party_id, network_id,
       count(*) OVER network AS network_parties, (sum(bookings) OVER network)::BIGINT AS network_bookings
FROM parties LEFT JOIN (SELECT agent AS party, sum(bookings) AS bookings FROM links GROUP BY agent) USING (party)
WINDOW network AS (PARTITION BY network_id)
