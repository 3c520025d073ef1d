WITH lines AS (
    SELECT z::INT AS z, i::INT AS i, (i + 0.5) / (256 * pow(2, z)) AS share,
           floor((90 - degrees(atan(sinh(pi() * (1 - 2 * share))))) * 120 + 0.5)::INT AS gy,
           floor((share * 360 - 180 + 180) * 120 + 0.5)::INT AS gx
    FROM (SELECT z, unnest(range(256 << z)) AS i FROM range(10) zooms(z))
),
shown AS (
    SELECT down.z, down.i // 256 AS tile_y, across.i // 256 AS tile_x, down.i % 256 AS py, across.i % 256 AS px, rgb
    FROM coloured_world w JOIN lines down ON down.gy = w.gy
    JOIN lines across ON across.gx * 10 + across.z = w.gx * 10 + down.z
)
SELECT z, tile_y, tile_x, concat_ws('/', z, tile_y, tile_x) AS row_key, 256 AS side,
       count(*) AS n_pixels, sum((py * 256 + px + 1) * rgb % 1000000007)::BIGINT AS checksum
FROM shown
GROUP BY z, tile_y, tile_x
