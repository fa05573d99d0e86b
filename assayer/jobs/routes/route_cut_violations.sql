-- uses: route_cities
WITH arcs AS (
    SELECT *, if(draft >= 0.0001 AND NOT isnan(draft), draft, 0) AS weight FROM route_arcs
), subsets AS (
    SELECT graph_id, list_id, list(DISTINCT city) AS members
    FROM route_stops JOIN route_cities USING (graph_id, city)
    WHERE list_kind = 'subset'
    GROUP BY graph_id, list_id
    HAVING len(members) < any_value(cities)
)
SELECT graph_id, 'degree' AS rule_name, city AS first_id, NULL::BIGINT AS second_id,
    sum(weight) AS total
FROM (SELECT *, unnest([src, dst]) AS city FROM arcs)
GROUP BY graph_id, city HAVING abs(total - 2) > 0.0001
UNION ALL
SELECT graph_id, 'pair', least(src, dst), greatest(src, dst), sum(weight) AS total
FROM arcs GROUP BY ALL HAVING total - 1 > 0.0001
UNION ALL
SELECT graph_id, 'subset', list_id, NULL,
    sum(if(list_contains(members, src) <> list_contains(members, dst), weight, 0)) AS total
FROM subsets JOIN arcs USING (graph_id) GROUP BY graph_id, list_id HAVING 2 - total > 0.0001
