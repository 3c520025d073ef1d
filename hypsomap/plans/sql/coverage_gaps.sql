WITH beside AS (
    SELECT lat - dy AS lat, lon + dx AS lon, count(DISTINCT cell) AS n_neighbours,
           count(*) FILTER (altitude > 0 AND (dx = 0 AND r = 60 + 60 * dy OR dy = 0 AND c = 60 + 60 * dx))
               AS n_land_edge
    FROM current_grids, around GROUP BY 1, 2
),
broken AS (
    SELECT lat, lon, count(*) AS n_invalid_files FROM raster_files JOIN cell_names USING (path) GROUP BY lat, lon
),
gaps AS (SELECT * FROM beside FULL JOIN broken USING (lat, lon))
SELECT printf('%s%02d%s%03d', if(lat < 0, 'S', 'N'), abs(lat), if(lon < 0, 'W', 'E'), abs(lon)) AS cell, lat, lon,
       coalesce(n_neighbours, 0)::INT AS n_neighbours, coalesce(n_land_edge, 0)::INT AS n_land_edge,
       coalesce(n_invalid_files, 0) AS n_invalid_files
FROM gaps ANTI JOIN current_files USING (lat, lon)
WHERE lat BETWEEN -90 AND 89 AND lon BETWEEN -180 AND 179
