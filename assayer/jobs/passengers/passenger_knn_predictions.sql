-- uses: passenger_coded_features
WITH points AS (
    SELECT passenger_id, survived, list(coalesce(scaled, 0) ORDER BY feature) AS point
    FROM passenger_coded_features JOIN passengers USING (passenger_id)
    GROUP BY ALL
), pairs AS (
    SELECT q.passenger_id, v.survived, list_distance(q.point, v.point) ** 2 AS distance
    FROM points q, points v
    WHERE q.survived IS NULL AND v.survived IS NOT NULL
)
SELECT passenger_id, if(fourth < 1e-9, 0, fourth) AS radius, count(*) AS voters,
    sum(survived)::BIGINT AS yes_votes, (2 * yes_votes > voters)::INT AS predicted
FROM pairs
JOIN (SELECT passenger_id, list_max(min(distance, 4)) AS fourth FROM pairs GROUP BY ALL)
    USING (passenger_id)
WHERE distance < fourth + 1e-9
GROUP BY passenger_id, fourth
