-- uses: route_cities
WITH legs AS (
    SELECT list_id, graph_id, city AS src,
        coalesce(lead(city) OVER tour, first(city) OVER tour) AS dst
    FROM route_stops
    WHERE list_kind = 'tour'
    WINDOW tour AS (PARTITION BY list_id ORDER BY stop_no)
), visits AS (
    SELECT list_id, graph_id, src AS city, count(*) AS n FROM legs GROUP BY ALL
)
SELECT list_id, graph_id, 'missing_leg' AS fault, src AS city, dst AS next_city, count(*) AS n
FROM legs ANTI JOIN route_arcs USING (graph_id, src, dst) GROUP BY ALL
UNION ALL
SELECT list_id, graph_id, 'repeated_city', city, NULL, n FROM visits WHERE n > 1
UNION ALL
SELECT list_id, graph_id, 'unknown_city', city, NULL, n
FROM visits ANTI JOIN route_cities USING (graph_id, city)
UNION ALL
SELECT list_id, graph_id, 'skipped_city', city, NULL, 0
FROM (SELECT DISTINCT list_id, graph_id FROM visits) JOIN route_cities USING (graph_id)
ANTI JOIN visits USING (list_id, graph_id, city)
