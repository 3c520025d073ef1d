SELECT *, sum(area_km2) OVER (ORDER BY upto_m) / sum(area_km2) OVER () AS share_below
FROM (
    SELECT (100 * ceil(altitude / 100))::INT AS upto_m, count(*) AS n_land,
           sum(0.8586 * sin(radians((gy + 0.5) / 120))) AS area_km2
    FROM world WHERE altitude > 0 GROUP BY 1)
