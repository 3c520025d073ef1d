SELECT cell, side,
       count(*) FILTER (band = 'water') AS n_water, count(*) FILTER (band = 'low') AS n_low,
       count(*) FILTER (band = 'high') AS n_high, count(*) FILTER (band = 'error') AS n_error,
       count(*) - count(height) AS n_void, min(height) AS min_altitude, max(height) AS max_altitude,
       quantile_disc(height, 0.5) AS median_altitude, avg(height) AS mean_altitude,
       stddev_pop(height) AS stddev_altitude
FROM current_files
JOIN (SELECT *, nullif(altitude, -32768) AS height FROM file_samples) USING (path, side)
JOIN colours ON a = least(greatest(altitude, 0), 8001)
GROUP BY cell, side
