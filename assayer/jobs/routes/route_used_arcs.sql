SELECT graph_id, src, dst, if(abs(draft - 1) < 0.0001, 'full', 'fractional') AS arc_kind,
    dist * draft AS weighted_length, sum(dist * draft) OVER (PARTITION BY graph_id) AS draft_length
FROM route_arcs
WHERE draft >= 0.0001 AND NOT isnan(draft)
