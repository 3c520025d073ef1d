SELECT gy, gx, altitude, band FROM coloured_world
