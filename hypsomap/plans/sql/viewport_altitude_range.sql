WITH screen_rows AS (
    SELECT viewport_id, (floor(cx - width / 2) * f)::INT AS first_gx, (width * f)::INT AS n_columns,
           unnest(range((floor(cy - height / 2) * f)::INT, ((floor(cy - height / 2) + height) * f)::INT))::INT AS gy
    FROM usable_views WHERE layer = 'mosaic'
)
SELECT viewport_id, count(altitude) AS n_known, count(*) FILTER (altitude > 0) AS n_land,
       min(altitude) AS min_altitude, max(altitude) AS max_altitude, avg(altitude) AS mean_altitude
FROM screen_rows s LEFT JOIN known k ON k.gy = s.gy AND k.gx >= first_gx AND k.gx < first_gx + n_columns
GROUP BY viewport_id
