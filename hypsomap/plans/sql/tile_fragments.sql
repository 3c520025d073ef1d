SELECT z, tile_y, tile_x, cell, path, min(py) AS py0, min(px) AS px0,
       max(py) - min(py) + 1 AS height, max(px) - min(px) + 1 AS width,
       count(*) FILTER (band = 'water') AS n_water, sum((py * 256 + px + 1) * rgb % 1000000007)::BIGINT AS checksum
FROM mosaic_pixels
GROUP BY z, tile_y, tile_x, cell, path
