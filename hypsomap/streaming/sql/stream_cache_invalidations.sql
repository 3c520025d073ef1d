SELECT request_id, visitor_id, layer, r.row_key, write_id, written_at
FROM requests r JOIN accepted_writes USING (layer, z, tile_y, tile_x)
WHERE epoch_us(written_at) - epoch_us(requested_at) BETWEEN 1 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY written_at, write_id) = 1
