-- uses: transport_lanes
SELECT network_id, count(*) FILTER (site_kind = 'source') AS sources,
    count(*) FILTER (site_kind = 'sink') AS sinks,
    coalesce(sum(quantity) FILTER (site_kind = 'source'), 0)::BIGINT AS supply,
    coalesce(sum(quantity) FILTER (site_kind = 'sink'), 0)::BIGINT AS demand,
    sources * sinks - coalesce(any_value(costed), 0) AS missing_costs,
    CASE WHEN sources * sinks = 0 OR missing_costs > 0 OR min(coalesce(quantity, -1)) < 0
        THEN 'invalid'
        WHEN demand > supply THEN 'short' WHEN demand = supply THEN 'balanced'
        ELSE 'surplus' END AS status,
    if(status = 'invalid', NULL, greatest(supply - demand, 0)) AS dummy_demand,
    if(status = 'invalid', NULL, greatest(demand - supply, 0)) AS shortfall
FROM transport_sites
LEFT JOIN (SELECT network_id, count(unit_cost) AS costed FROM transport_lanes GROUP BY ALL)
    USING (network_id)
GROUP BY network_id
