SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, layer, count(*) AS n_requests,
       count(*) FILTER (status = 400) AS n_misses, count(*) FILTER (NOT keyed) AS n_malformed,
       n_requests >= 20 AND 4 * n_misses > n_requests AS alert
FROM answered_requests
GROUP BY 1, 2
