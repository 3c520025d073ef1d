SELECT cell, record_id, cell || '.hgt' AS file_name, side,
       count(*) FILTER (wide != altitude) AS n_wrapped,
       count(*) FILTER (was.band != narrowed.band) AS n_recoloured,
       sha256(unhex(string_agg(printf('%04X', altitude & 65535), '' ORDER BY r, c))) AS sha256
FROM record_samples JOIN current_records USING (cell, side)
JOIN colours was ON was.a = least(greatest(wide, 0), 8001)
JOIN colours narrowed ON narrowed.a = least(greatest(altitude, 0), 8001)
GROUP BY cell, record_id, side
