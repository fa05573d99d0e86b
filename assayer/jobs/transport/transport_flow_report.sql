-- uses: transport_lanes
SELECT network_id, site, site_kind,
    coalesce(sum(planned) FILTER (site IN (src, dst)), 0)::BIGINT AS moved,
    coalesce(sum(planned * unit_cost) FILTER (site IN (src, dst)), 0)::BIGINT AS site_cost,
    count(*) FILTER (site IN (src, dst) AND planned <> 0 AND unit_cost IS NULL) AS uncosted_lanes,
    quantity - moved AS remaining, coalesce(sum(planned * unit_cost), 0)::BIGINT AS total_cost
FROM transport_sites LEFT JOIN transport_lanes USING (network_id)
GROUP BY network_id, site, site_kind, quantity
