WITH tiles AS (
    SELECT lat + 90 AS tile_y, lon + 180 AS tile_x, side, sum((r * side + c + 1) * rgb % 1000000007)::BIGINT AS checksum
    FROM current_files JOIN file_samples USING (path, side) JOIN colours ON a = least(greatest(altitude, 0), 8001)
    GROUP BY lat, lon, side
)
SELECT request_id, row_key, if(side IS NULL, 400, 200) AS status, side, checksum
FROM requests LEFT JOIN tiles USING (tile_y, tile_x)
WHERE layer = 'cell'
