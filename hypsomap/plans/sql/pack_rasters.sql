SELECT cell, side * side AS n_values, (4 + 4 * side * side)::BIGINT AS n_bytes,
       sha256(unhex(printf('%08X', side * side) || string_agg(printf('%08X', altitude & 4294967295), '' ORDER BY r, c)))
           AS sha256
FROM current_files JOIN file_samples USING (path, side)
GROUP BY cell, side
