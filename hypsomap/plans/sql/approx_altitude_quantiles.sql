SELECT belt, unnest([2, 10, 25, 50, 75, 90, 98]) AS pct, n_land, unnest(altitudes) AS altitude
FROM (
    SELECT belt, count(*) AS n_land, quantile_disc(altitude, [0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98]) AS altitudes
    FROM (SELECT (10 * floor(lat / 10))::INT AS belt, altitude FROM world WHERE altitude > 0)
    GROUP BY ROLLUP (belt) HAVING n_land > 0)
