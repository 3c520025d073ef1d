WITH earlier AS (
    SELECT * FROM valid_files WHERE modified_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY modified_at DESC, path DESC) = 1
),
changes AS (
    SELECT cell, earlier.path IS NOT NULL AS was_drawn,
           earlier.content IS DISTINCT FROM current_files.content AS changed
    FROM current_files LEFT JOIN earlier USING (cell)
)
SELECT z, tile_y, tile_x, if(bool_or(was_drawn), 'redrawn', 'added') AS outcome,
       (count(DISTINCT cell) FILTER (changed))::INT AS n_changed_cells,
       count(*) AS n_pixels, sum((py * 256 + px + 1) * rgb % 1000000007)::BIGINT AS checksum
FROM mosaic_pixels JOIN changes USING (cell)
GROUP BY z, tile_y, tile_x HAVING bool_or(changed)
