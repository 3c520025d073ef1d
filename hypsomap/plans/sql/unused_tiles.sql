SELECT layer, z, tile_y, tile_x, count(request_id) AS n_hits, max(requested_at) AS last_requested_at, n_bytes
FROM (SELECT layer, z, tile_y, tile_x, sum(octet_length(png))::BIGINT AS n_bytes FROM stored_tiles GROUP BY ALL)
LEFT JOIN requests USING (layer, z, tile_y, tile_x)
GROUP BY layer, z, tile_y, tile_x, n_bytes
HAVING n_hits = 0 OR last_requested_at <= (SELECT max(requested_at) - INTERVAL 336 HOURS FROM tile_requests)
