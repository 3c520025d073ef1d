SELECT gy, gx, altitude, z, f AS factor FROM world, levels WHERE z > 0
