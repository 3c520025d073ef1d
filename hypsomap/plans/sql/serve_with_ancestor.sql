WITH misses AS (
    SELECT request_id, layer, z, tile_y, tile_x FROM answered_requests
    WHERE status = 400 AND tile_y >= 0 AND tile_x >= 0
      AND (layer = 'mosaic' AND z BETWEEN 0 AND 3 OR layer = 'mercator' AND z BETWEEN 0 AND 9)
),
ancestors AS (
    SELECT request_id, k::INT AS steps_up, layer, if(layer = 'mosaic', m.z + k, m.z - k) AS z,
           m.tile_y >> k AS tile_y, m.tile_x >> k AS tile_x, 256 / pow(2, k) AS crop_size,
           m.tile_y % (1 << k) * crop_size AS crop_y, m.tile_x % (1 << k) * crop_size AS crop_x
    FROM misses m, range(1, 10) steps(k) WHERE k <= if(layer = 'mosaic', 3 - m.z, m.z)
),
nearest AS (
    SELECT *, concat_ws('/', z, tile_y, tile_x) AS row_key
    FROM ancestors JOIN current_tiles USING (layer, z, tile_y, tile_x)
    QUALIFY steps_up = min(steps_up) OVER (PARTITION BY request_id)
)
SELECT request_id, steps_up, row_key, version_id, crop_y, crop_x, crop_size
FROM misses LEFT JOIN nearest USING (request_id)
