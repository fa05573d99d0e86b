-- Each graph's cities, with their number.
SELECT *, count(*) OVER (PARTITION BY graph_id) AS cities
FROM (SELECT DISTINCT graph_id, unnest([src, dst]) AS city FROM route_arcs)
