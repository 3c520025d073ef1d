SELECT s.layer, s.z, count(n_bytes) AS n_tiles, count(*) AS n_versions,
       coalesce(sum(n_bytes), 0)::BIGINT AS current_bytes,
       coalesce(sum(octet_length(s.png)) FILTER (n_bytes IS NULL), 0)::BIGINT AS old_bytes,
       max(n_bytes) AS max_bytes, max(s.written_at) AS last_written_at
FROM stored_tiles s LEFT JOIN current_tiles USING (version_id)
GROUP BY ROLLUP (s.layer, s.z)
