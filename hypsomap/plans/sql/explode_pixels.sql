SELECT cell, r AS "row", c AS col, altitude FROM current_files JOIN file_samples USING (path)
