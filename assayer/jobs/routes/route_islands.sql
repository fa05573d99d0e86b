-- uses: route_cities, route_used_arcs
WITH RECURSIVE links AS (
    SELECT graph_id, unnest([src, dst]) AS city, unnest([dst, src]) AS other FROM route_used_arcs
), reached(graph_id, origin, city) AS (
    SELECT graph_id, city, city FROM route_cities
    UNION
    SELECT graph_id, origin, other FROM reached JOIN links USING (graph_id, city)
        WHERE other > origin
)
SELECT *, count(*) OVER (PARTITION BY graph_id, island) AS island_size,
    count(DISTINCT island) OVER (PARTITION BY graph_id) AS island_count
FROM (SELECT graph_id, city, min(origin) AS island FROM reached GROUP BY ALL)
