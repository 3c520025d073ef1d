SELECT layer, z, tile_y, tile_x, row_number() OVER popular AS place, n_hits, n_bytes,
       (sum(n_hits) OVER popular)::BIGINT AS running_hits, (sum(n_bytes) OVER popular)::BIGINT AS running_bytes
FROM (SELECT layer, z, tile_y, tile_x, n_bytes, count(*) AS n_hits
      FROM answered_requests WHERE status = 200 GROUP BY ALL)
WINDOW popular AS (ORDER BY n_hits DESC, layer, z, tile_y, tile_x)
QUALIFY 10 * (running_hits - n_hits) < 9 * sum(n_hits) OVER ()
