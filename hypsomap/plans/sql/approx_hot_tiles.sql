SELECT r.layer, r.z, tile_y, tile_x, count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM requests r JOIN tile_requests USING (request_id)
WHERE keyed
GROUP BY r.layer, r.z, tile_y, tile_x
QUALIFY 200 * n_estimate >= n_total
