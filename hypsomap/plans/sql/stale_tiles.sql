WITH called_for AS (
    SELECT DISTINCT 'mosaic' AS layer, z, tile_y, tile_x, cell FROM mosaic_pixels
    UNION ALL
    SELECT 'cell', 1, lat + 90, lon + 180, cell FROM current_files
)
SELECT layer, z, tile_y, tile_x, if(written_at IS NULL, 'missing', 'stale') AS reason, written_at,
       max(modified_at) AS source_at, (count(*) FILTER (coalesce(modified_at > written_at, true)))::INT AS n_newer_cells
FROM called_for JOIN current_files USING (cell) LEFT JOIN current_tiles USING (layer, z, tile_y, tile_x)
GROUP BY layer, z, tile_y, tile_x, written_at HAVING n_newer_cells > 0
