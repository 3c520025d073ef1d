SELECT layer, z, tile_y, tile_x,
       CASE WHEN version_id IS NULL THEN 'inserted' WHEN w.written_at >= t.written_at THEN 'updated' ELSE 'kept' END
           AS outcome,
       if(outcome = 'kept', t.written_at, w.written_at) AS written_at,
       octet_length(if(outcome = 'kept', t.png, w.png)) AS n_bytes, sha256(if(outcome = 'kept', t.png, w.png)) AS sha256
FROM current_tiles t FULL JOIN last_writes w USING (layer, z, tile_y, tile_x)
