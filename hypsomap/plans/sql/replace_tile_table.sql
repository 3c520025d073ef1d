SELECT layer, z, tile_y, tile_x, concat_ws('/', z, tile_y, tile_x) AS row_key, write_id, written_at,
       octet_length(png) AS n_bytes, sha256(png) AS sha256
FROM last_writes
