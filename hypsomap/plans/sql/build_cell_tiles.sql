SELECT 1 AS z, lat + 90 AS tile_y, lon + 180 AS tile_x, concat_ws('/', 1, lat + 90, lon + 180) AS row_key, side,
       count(*) AS n_pixels, sum((r * side + c + 1) * rgb % 1000000007)::BIGINT AS checksum
FROM current_files JOIN file_samples USING (path, side) JOIN colours ON a = least(greatest(altitude, 0), 8001)
GROUP BY lat, lon, side
