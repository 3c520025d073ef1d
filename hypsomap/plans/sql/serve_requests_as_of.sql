WITH history AS (
    SELECT layer, z, tile_y, tile_x, 'store' AS origin, version_id AS entry_id, written_at, octet_length(png) AS n_bytes
    FROM stored_tiles
    UNION ALL
    SELECT layer, z, tile_y, tile_x, 'write', write_id, written_at, octet_length(png) FROM accepted_writes
)
SELECT request_id, if(origin IS NULL, 400, 200) AS status, origin, entry_id, written_at, n_bytes
FROM requests r LEFT JOIN history h
  ON h.layer = r.layer AND h.z = r.z AND h.tile_y = r.tile_y AND h.tile_x = r.tile_x AND written_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY written_at DESC, origin DESC, entry_id DESC) = 1
