SELECT request_date, layer, z, count(*) AS n_requests, count(version_id) AS n_hits,
       count(version_id) / count(*) AS hit_rate,
       coalesce(sum(n_bytes), 0)::BIGINT AS n_bytes, count(DISTINCT visitor_id) AS n_visitors
FROM answered_requests
GROUP BY request_date, layer, z
