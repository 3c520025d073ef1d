SELECT path, lat, lon, cell, lat + 90 AS cell_y, lon + 180 AS cell_x
FROM raster_files JOIN cell_names USING (path)
WHERE in_range
