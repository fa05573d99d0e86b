-- The lanes that lead from a source to a sink of the same network.
SELECT l.*
FROM (
    SELECT network_id, site AS src, unnest(lanes, recursive := TRUE)
    FROM transport_sites
    WHERE site_kind = 'source'
) l
JOIN transport_sites s ON s.network_id = l.network_id AND s.site = l.dst AND s.site_kind = 'sink'
