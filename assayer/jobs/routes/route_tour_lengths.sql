-- uses: route_cities
WITH legs AS (
    SELECT list_id, graph_id, city AS src,
        coalesce(lead(city) OVER tour, first(city) OVER tour) AS dst
    FROM route_stops
    WHERE list_kind = 'tour'
    WINDOW tour AS (PARTITION BY list_id ORDER BY stop_no)
), tours AS (
    SELECT list_id, graph_id, count(*) AS stops, count(*) - count(dist) AS missing_legs,
        if(missing_legs = 0, sum(dist), NULL)::BIGINT AS tour_length,
            list(src ORDER BY src) AS visited
    FROM legs LEFT JOIN route_arcs USING (graph_id, src, dst)
    GROUP BY list_id, graph_id
)
SELECT * EXCLUDE (visited, wanted), coalesce(visited = wanted, FALSE) AS visits_each_once,
    visits_each_once AND missing_legs = 0 AS is_valid
FROM tours
LEFT JOIN (SELECT graph_id, list(city ORDER BY city) AS wanted FROM route_cities GROUP BY ALL)
    USING (graph_id)
