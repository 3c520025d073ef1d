WITH deliveries AS (
    SELECT path, cell, lag(path) OVER in_order AS previous_path, content = lag(content) OVER in_order AS same_bytes
    FROM valid_files WINDOW in_order AS (PARTITION BY cell ORDER BY modified_at, path)
),
pairs AS (
    SELECT d.*, nullif(a.altitude, -32768) AS was, nullif(b.altitude, -32768) AS now
    FROM deliveries d JOIN file_grids a ON a.path = d.previous_path
    LEFT JOIN file_grids b ON b.path = d.path AND b.r = a.r AND b.c = a.c
)
SELECT path, cell, previous_path, same_bytes,
       (count(*) FILTER (was IS NULL AND now IS NOT NULL))::INT AS n_filled,
       (count(*) FILTER (was IS NOT NULL AND now IS NULL))::INT AS n_voided,
       (count(*) FILTER (was != now))::INT AS n_changed,
       coalesce(max(abs(now - was)), 0) AS max_change, coalesce(sum(now - was), 0)::BIGINT AS net_change
FROM pairs
GROUP BY path, cell, previous_path, same_bytes
