SELECT cell, r AS "row", c AS col, gy, gx, altitude FROM world
