SELECT viewport_id, viewport_id IN (SELECT viewport_id FROM usable_views) AS usable, count(tile_y) AS n_tiles,
       count(n_bytes) AS n_hits, count(tile_y) - count(n_bytes) AS n_misses,
       coalesce(sum(n_bytes), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT viewport_id FROM viewports)
LEFT JOIN view_tiles USING (viewport_id) LEFT JOIN current_tiles USING (layer, z, tile_y, tile_x)
GROUP BY viewport_id
