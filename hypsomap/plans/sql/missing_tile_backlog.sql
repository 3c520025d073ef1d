SELECT layer, z, tile_y, tile_x, count(*) AS n_requests, count(DISTINCT visitor_id) AS n_visitors,
       max(requested_at) AS last_requested_at, count(write_id) > 0 AS has_write,
       row_number() OVER (PARTITION BY layer ORDER BY n_visitors DESC, n_requests DESC, z, tile_y, tile_x) AS place
FROM answered_requests LEFT JOIN last_writes USING (layer, z, tile_y, tile_x)
WHERE keyed AND status = 400 AND layer IN ('cell', 'mosaic', 'mercator')
GROUP BY layer, z, tile_y, tile_x
