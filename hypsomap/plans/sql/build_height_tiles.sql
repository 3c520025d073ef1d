SELECT z, y // 256 AS tile_y, x // 256 AS tile_x, min(h) AS min_altitude, max(h) AS max_altitude, count(*) AS n_pixels,
       sum((y % 256 * 256 + x % 256 + 1)::BIGINT * (h + 32768) * 256 % 1000000007)::BIGINT AS checksum
FROM (SELECT z, gy // f AS y, gx // f AS x, floor(avg(altitude) + 0.5)::INT AS h FROM known, levels GROUP BY 1, 2, 3)
GROUP BY 1, 2, 3
