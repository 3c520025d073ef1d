WITH fused AS (
    SELECT lat, lon, side, (r * side + c) // 2 AS i,
           sum(if((r * side + c) % 2 = 0, altitude::BIGINT * 65536, (altitude + 65536) % 65536)) AS altitude
    FROM current_files JOIN file_samples USING (path, side)
    GROUP BY ALL HAVING count(*) = 2
)
SELECT 1 AS z, lat + 90 AS tile_y, lon + 180 AS tile_x, concat_ws('/', 1, lat + 90, lon + 180) AS row_key, side,
       count(*) AS n_pixels, sum((i % side * side + i // side + 1) * stepped_rgb % 1000000007)::BIGINT AS checksum
FROM fused JOIN colours ON a = least(greatest(altitude, 0), 8001)
GROUP BY lat, lon, side
