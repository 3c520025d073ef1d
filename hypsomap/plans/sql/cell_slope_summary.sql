SELECT cell, count(*) AS n_measured, avg(slope) AS mean_slope, max(slope) AS max_slope,
       count(*) FILTER (slope >= 15) AS n_steep,
       count(*) FILTER (q < 0) AS n_north_facing, count(*) FILTER (q > 0) AS n_south_facing
FROM (SELECT *, degrees(atan(sqrt(p * p + q * q))) AS slope FROM gradients WHERE altitude > 0)
GROUP BY cell
