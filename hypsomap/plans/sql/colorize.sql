SELECT gy, gx, altitude, (rgb - 16777216)::INT AS argb FROM coloured_world
