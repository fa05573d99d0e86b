-- uses: passenger_coded_features
WITH points AS (
    SELECT *, (row_number() OVER (PARTITION BY survived ORDER BY passenger_id) - 1) % 5 AS fold
    FROM (
        SELECT passenger_id, survived, list(coalesce(code, 0) ORDER BY feature) AS point
        FROM passenger_coded_features JOIN passengers USING (passenger_id)
        WHERE survived IS NOT NULL
        GROUP BY ALL
    )
), pairs AS (
    SELECT q.passenger_id, v.survived AS vote,
        round(list_distance(q.point, v.point) ** 2) AS distance
    FROM points q JOIN points v ON q.fold <> v.fold
), votes AS (
    SELECT passenger_id, k, (avg(vote) > 0.5)::INT AS predicted
    FROM pairs
    JOIN (SELECT passenger_id, min(distance, 24) AS radii FROM pairs GROUP BY ALL)
        USING (passenger_id),
        range(1, 25) r(k)
    WHERE distance <= radii[-1] AND distance <= radii[least(k, len(radii))]
    GROUP BY ALL
), folds AS (
    SELECT k, fold, count(*) AS n, count(*) FILTER (coalesce(predicted, 0) = survived) AS hits
    FROM (SELECT * FROM points, range(1, 25) r(k)) LEFT JOIN votes USING (passenger_id, k)
    GROUP BY ALL
)
SELECT k::INT AS k, sum(hits)::BIGINT AS correct, avg(hits / n) AS mean_accuracy,
    row_number() OVER (ORDER BY round(avg(hits / n), 9) DESC, k) = 1 AS is_best
FROM folds
GROUP BY folds.k
