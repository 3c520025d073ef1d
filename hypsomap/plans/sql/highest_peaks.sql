SELECT z, gy // (256 * f) AS tile_y, gx // (256 * f) AS tile_x,
       (row_number() OVER (PARTITION BY z, tile_y, tile_x ORDER BY altitude DESC, gy, gx))::INT AS place, gy, gx,
       altitude
FROM neighbourhoods, levels
WHERE altitude BETWEEN 1 AND 8000 AND len(neighbours) = 8 AND neighbours[8] < altitude
QUALIFY place <= 10
