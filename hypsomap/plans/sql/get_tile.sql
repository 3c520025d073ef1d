SELECT layer, z, tile_y, tile_x, '9/186/254' AS row_key, version_id, side, written_at, png
FROM current_tiles
WHERE layer = 'mercator' AND z = 9 AND tile_y = 186 AND tile_x = 254
