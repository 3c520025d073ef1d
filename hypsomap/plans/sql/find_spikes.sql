SELECT gy, gx, cell, altitude, if(altitude > neighbours[-1], 'spike', 'pit') AS kind,
       greatest(altitude - neighbours[-1], neighbours[1] - altitude) AS excess,
       neighbours[(len(neighbours) + 1) // 2] AS replacement
FROM neighbourhoods
WHERE len(neighbours) >= 3 AND excess > 500
