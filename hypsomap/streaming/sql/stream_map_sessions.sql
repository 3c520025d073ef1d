WITH paused AS (
    SELECT *, epoch_us(requested_at) - lag(epoch_us(requested_at))
                  OVER (PARTITION BY visitor_id ORDER BY requested_at, request_id) > 1800000000 AS after_pause
    FROM requests WHERE visitor_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY visitor_id ORDER BY requested_at, request_id)
               AS session_no
    FROM paused
),
zoomed AS (
    SELECT *, layer = lag(layer) OVER alike AND z != lag(z) OVER alike AS has_zoomed
    FROM numbered WINDOW alike AS (PARTITION BY visitor_id, session_no, keyed ORDER BY requested_at, request_id)
)
SELECT visitor_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS n_requests,
       count(DISTINCT (layer, row_key)) FILTER (keyed) AS n_tiles, count(*) FILTER (has_zoomed) AS n_zoom_changes
FROM zoomed
GROUP BY visitor_id, session_no
