WITH compared AS (
    SELECT cell, (count(*) FILTER (f.altitude != p.wide))::INT AS n_different,
           (count(*) FILTER (filed.band != packed.band))::INT AS n_other_band
    FROM current_grids f JOIN record_grids p USING (cell, r, c)
    JOIN colours filed ON filed.a = least(greatest(f.altitude, 0), 8001)
    JOIN colours packed ON packed.a = least(greatest(p.wide, 0), 8001)
    GROUP BY cell
),
cells AS (SELECT cell, path, record_id FROM current_files FULL JOIN current_records USING (cell))
SELECT cell,
       CASE WHEN record_id IS NULL THEN 'files_only' WHEN path IS NULL THEN 'packed_only'
            WHEN n_different = 0 THEN 'equal' ELSE 'different' END AS verdict,
       path, record_id, n_different, n_other_band
FROM cells LEFT JOIN compared USING (cell)
