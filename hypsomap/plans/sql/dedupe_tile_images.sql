SELECT sha256(png) AS sha256, n_bytes, count(*) AS n_tiles, count(DISTINCT layer)::INT AS n_layers,
       (count(*) - 1) * n_bytes AS saved_bytes
FROM current_tiles
GROUP BY png, n_bytes
