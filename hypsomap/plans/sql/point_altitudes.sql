WITH points AS (
    SELECT viewport_id, cell, path,
           (floor(p.lat) + 1 - p.lat) * (side - 1) AS v, (p.lon - floor(p.lon)) * (side - 1) AS u,
           least(floor(v), side - 2)::INT AS r0, least(floor(u), side - 2)::INT AS c0
    FROM (SELECT DISTINCT viewport_id, lat, lon FROM viewports) p
    LEFT JOIN current_files f ON f.lat = floor(p.lat) AND f.lon = floor(p.lon)
),
corners AS (SELECT *, r0 + dy AS r, c0 + dx AS c FROM points, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) steps(dy, dx))
SELECT viewport_id, cell,
       CASE WHEN min(altitude) > -32768 THEN sum(altitude * (1 - abs(v - r)) * (1 - abs(u - c))) END AS altitude
FROM corners LEFT JOIN file_samples USING (path, r, c)
GROUP BY viewport_id, cell
