WITH RECURSIVE overviews(z, y, x, altitude) AS (
    SELECT 0, gy, gx, altitude FROM known
    UNION ALL
    SELECT z + 1, y // 2, x // 2, floor(avg(altitude) + 0.5)::INT FROM overviews WHERE z < 8 GROUP BY 1, 2, 3
)
SELECT z, y // 256 AS tile_y, x // 256 AS tile_x, concat_ws('/', z, y // 256, x // 256) AS row_key, 256 AS side,
       count(*) AS n_pixels, sum((y % 256 * 256 + x % 256 + 1) * rgb % 1000000007)::BIGINT AS checksum
FROM overviews JOIN colours ON a = least(greatest(altitude, 0), 8001)
WHERE z > 0
GROUP BY z, y // 256, x // 256
