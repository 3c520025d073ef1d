SELECT 1 AS z, y // 256 AS tile_y, x // 256 AS tile_x, concat_ws('/', 1, y // 256, x // 256) AS row_key, 256 AS side,
       count(*) AS n_pixels, sum((y % 256 * 256 + x % 256 + 1) * stepped_rgb % 1000000007)::BIGINT AS checksum
FROM stacked_pixels
GROUP BY y // 256, x // 256
