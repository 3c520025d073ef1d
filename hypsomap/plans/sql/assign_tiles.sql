SELECT gy, gx, altitude, 0 AS z, gy // 256 AS tile_y, gx // 256 AS tile_x, gy % 256 AS py, gx % 256 AS px FROM world
