SELECT z, tile_y, tile_x, concat_ws('/', z, tile_y, tile_x) AS row_key, 256 AS side,
       count(*) AS n_pixels, sum((py * 256 + px + 1) * rgb % 1000000007)::BIGINT AS checksum
FROM mosaic_pixels
GROUP BY z, tile_y, tile_x
