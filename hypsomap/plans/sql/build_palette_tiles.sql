WITH stops AS (
    SELECT palette, altitude::BIGINT AS height, arg_max(rgb, stop_id)::BIGINT & 16777215 AS rgb
    FROM palettes GROUP BY 1, 2
),
enclosing AS (
    SELECT palette, altitude,
           max(height) FILTER (height < altitude) AS lo, arg_max(rgb, height) FILTER (height < altitude) AS c0,
           min(height) FILTER (height >= altitude) AS hi, arg_min(rgb, height) FILTER (height >= altitude) AS c1
    FROM stops, (SELECT DISTINCT altitude FROM world) GROUP BY palette, altitude
),
shades AS (
    SELECT palette, altitude,
           sum(unit * coalesce(
               (c0 // unit % 256 * (hi - altitude) + c1 // unit % 256 * (altitude - lo) + (hi - lo) // 2) // (hi - lo),
               coalesce(c0, c1) // unit % 256))::BIGINT AS rgb
    FROM enclosing, (VALUES (1), (256), (65536)) channels(unit) GROUP BY palette, altitude
)
SELECT palette, gy // 256 AS tile_y, gx // 256 AS tile_x, count(*) AS n_pixels,
       sum((gy % 256 * 256 + gx % 256 + 1) * rgb % 1000000007)::BIGINT AS checksum
FROM world JOIN shades USING (altitude)
GROUP BY 1, 2, 3
