SELECT cell, path, sha256(content) AS sha256, (count(*) OVER (PARTITION BY content))::INT AS n_cells,
       first_value(cell) OVER (PARTITION BY content ORDER BY modified_at, path) AS first_cell
FROM current_files
WHERE path IN (SELECT path FROM file_samples WHERE altitude > 0)
QUALIFY n_cells > 1
