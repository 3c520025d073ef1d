WITH placed AS (
    SELECT z, y // (256 * f) AS tile_y, x // (256 * f) AS tile_x, y % (256 * f) AS py, x % (256 * f) AS px,
           if(z = 1, 512, 256) AS side, py < side AND px < side AS drawn, stepped_rgb
    FROM stacked_pixels, levels WHERE z > 0
)
SELECT z, tile_y, tile_x, concat_ws('/', z, tile_y, tile_x) AS row_key, side, count(*) FILTER (drawn) AS n_pixels,
       sum(if(drawn, (py * side + px + 1) * stepped_rgb % 1000000007, 0))::BIGINT AS checksum
FROM placed
GROUP BY z, tile_y, tile_x, side
