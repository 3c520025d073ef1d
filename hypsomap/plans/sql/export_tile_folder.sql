SELECT concat_ws('/', layer, z, tile_y, tile_x) || '.png' AS file_path, n_bytes, sha256(png) AS sha256
FROM current_tiles
WHERE layer IN ('cell', 'mosaic', 'mercator')
