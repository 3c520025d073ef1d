SELECT visitor_id, to_timestamp((floor(epoch(requested_at) / 300) - back) * 300) AS window_start,
       count(DISTINCT (layer, row_key)) AS n_tiles, count(*) AS n_requests
FROM requests, (VALUES (0), (1)) windows(back)
WHERE keyed AND visitor_id IS NOT NULL
GROUP BY 1, 2 HAVING n_tiles >= 50
