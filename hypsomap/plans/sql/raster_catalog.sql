SELECT path,
       CASE WHEN in_range IS NULL THEN 'bad_name'
            WHEN NOT in_range THEN 'out_of_range'
            WHEN side IS NULL THEN 'bad_size'
            WHEN path IN (SELECT path FROM current_files) THEN 'current'
            ELSE 'superseded' END AS verdict,
       if(in_range, n.cell, NULL) AS cell, if(in_range, n.lat, NULL) AS lat, if(in_range, n.lon, NULL) AS lon,
       if(in_range, n.lat + 90, NULL) AS cell_y, if(in_range, n.lon + 180, NULL) AS cell_x,
       octet_length(content) AS n_bytes, side
FROM raster_files LEFT JOIN cell_names n USING (path) LEFT JOIN sides ON octet_length(content) = 2 * side * side
