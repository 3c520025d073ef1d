SELECT layer, z, tile_y, tile_x, if(stays, NULL, write_id) AS write_id, if(stays, stored_at, sent_at) AS written_at,
       sha256(if(stays, stored_png, sent_png)) AS sha256, coalesce(n_writes, 0) AS n_writes
FROM (
    SELECT layer, z, tile_y, tile_x, write_id, n_writes, write_id IS NULL OR t.written_at > w.written_at AS stays,
           t.written_at AS stored_at, w.written_at AS sent_at, t.png AS stored_png, w.png AS sent_png
    FROM current_tiles t FULL JOIN last_writes w USING (layer, z, tile_y, tile_x))
