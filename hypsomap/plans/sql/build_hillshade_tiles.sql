SELECT gy // 256 AS tile_y, gx // 256 AS tile_x, count(*) AS n_pixels,
       sum((gy % 256 * 256 + gx % 256 + 1) * grey * 65793 % 1000000007)::BIGINT AS checksum
FROM (
    SELECT gy, gx, floor(255 * greatest(0, (sqrt(0.5) + p / 2 - q / 2) / sqrt(1 + p * p + q * q)) + 0.5)::BIGINT AS grey
    FROM gradients)
GROUP BY 1, 2
