SELECT gy, gx, cell, nullif(altitude, -32768) AS altitude, band, (rgb - 16777216)::INT AS argb,
       gy // 256 AS tile_y, gx // 256 AS tile_x, gy % 256 AS py, gx % 256 AS px
FROM coloured_world
