WITH ancestors AS (
    SELECT layer, if(layer = 'mosaic', t.z + k, t.z - k)::INT AS z,
           floor(tile_y / pow(2, k))::INT AS tile_y, floor(tile_x / pow(2, k))::INT AS tile_x, k
    FROM current_tiles t, range(1, 10) steps(k)
    WHERE layer = 'mosaic' AND t.z >= 0 AND t.z + k <= 3 OR layer = 'mercator' AND t.z <= 9 AND t.z - k >= 0
)
SELECT layer, z, tile_y, tile_x, count(*) AS n_descendants, (count(*) FILTER (k = 1))::INT AS n_children
FROM ancestors ANTI JOIN current_tiles USING (layer, z, tile_y, tile_x)
GROUP BY layer, z, tile_y, tile_x
