SELECT version_id, layer, z, tile_y, tile_x, concat_ws('/', z, tile_y, tile_x) AS row_key FROM stored_tiles
