WITH pairs AS (
    SELECT a.cell, 'east' AS edge, b.cell AS neighbour, a.altitude AS u, b.altitude AS v
    FROM current_grids a JOIN current_grids b ON b.lat = a.lat AND b.lon = a.lon + 1 AND b.r = a.r
    WHERE a.c = 120 AND b.c = 0
    UNION ALL
    SELECT a.cell, 'south', b.cell, a.altitude, b.altitude
    FROM current_grids a JOIN current_grids b ON b.lat = a.lat - 1 AND b.lon = a.lon AND b.c = a.c
    WHERE a.r = 120 AND b.r = 0
)
SELECT cell, edge, neighbour,
       (count(*) FILTER (u > -32768 AND v > -32768))::INT AS n_compared,
       (count(*) FILTER (u > -32768 AND v > -32768 AND u != v))::INT AS n_different,
       (count(*) FILTER ((u = -32768) != (v = -32768)))::INT AS n_one_void,
       max(abs(u - v)) FILTER (u > -32768 AND v > -32768) AS max_gap
FROM pairs
GROUP BY cell, edge, neighbour
