-- The terms that every other statement may use.
WITH
cell_names AS (
    SELECT path, lat, lon, lat BETWEEN -90 AND 89 AND lon BETWEEN -180 AND 179 AS in_range,
           printf('%s%02d%s%03d', if(lat < 0, 'S', 'N'), abs(lat), if(lon < 0, 'W', 'E'), abs(lon)) AS cell
    FROM (
        SELECT path,
               try_cast(name[2:3] AS INT) * if(name[1] IN ('S', 's'), -1, 1) AS lat,
               try_cast(name[5:7] AS INT) * if(name[4] IN ('W', 'w'), -1, 1) AS lon
        FROM (
            SELECT path, split_part(split_part(path, '/', -1), '.', 1) AS name
            FROM (SELECT path FROM raster_files UNION SELECT path FROM packed_rasters))
        WHERE regexp_full_match(name, '[NSns][0-9]{2}[EWew][0-9]{3}'))
),
sides(side) AS (VALUES (121), (1201)),
valid_files AS (
    SELECT cell, lat, lon, side, path, modified_at, content
    FROM raster_files JOIN cell_names USING (path) JOIN sides ON octet_length(content) = 2 * side * side
    WHERE in_range
),
current_files AS (
    SELECT * FROM valid_files QUALIFY row_number() OVER (PARTITION BY cell ORDER BY modified_at DESC, path DESC) = 1
),
file_samples AS (
    SELECT path, (i // side)::INT AS r, (i % side)::INT AS c, (('0x' || word)::INT + 32768) % 65536 - 32768 AS altitude,
           side
    FROM (
        SELECT path, side, unnest(range(side * side)) AS i, unnest(regexp_extract_all(hex(content), '.{4}')) AS word
        FROM valid_files)
),
file_grids AS (
    SELECT path, r // (side // 120) AS r, c // (side // 120) AS c, altitude
    FROM file_samples s WHERE s.r % (side // 120) = 0 AND s.c % (side // 120) = 0
),
current_grids AS (SELECT cell, lat, lon, path, r, c, altitude FROM current_files JOIN file_grids USING (path)),
world AS (
    SELECT *, (89 - lat) * 120 + r AS gy, (lon + 180) * 120 + c AS gx FROM current_grids WHERE r < 120 AND c < 120
),
known AS (SELECT cell, gy, gx, altitude FROM world WHERE altitude > -32768),
around(dy, dx) AS (VALUES (-1, -1), (-1, 0), (-1, 1), (0, -1), (0, 1), (1, -1), (1, 0), (1, 1)),
neighbourhoods AS (
    SELECT cell, gy, gx, altitude, list_sort(list(neighbour)) AS neighbours
    FROM known JOIN (SELECT gy + dy AS gy, gx + dx AS gx, altitude AS neighbour FROM known, around) USING (gy, gx)
    GROUP BY cell, gy, gx, altitude
),
gradients AS (
    SELECT k.*,
           (e.altitude - w.altitude) / (1853.2 * cos(radians(90 - k.gy / 120))) AS p,
           (n.altitude - s.altitude) / 1853.2::DOUBLE AS q
    FROM known k
    JOIN known n ON n.gy = k.gy - 1 AND n.gx = k.gx JOIN known s ON s.gy = k.gy + 1 AND s.gx = k.gx
    JOIN known w ON w.gy = k.gy AND w.gx = k.gx - 1 JOIN known e ON e.gy = k.gy AND e.gx = k.gx + 1
),
valid_records AS (
    SELECT DISTINCT cell, lat, lon, side, record_id, payload
    FROM packed_rasters JOIN cell_names USING (path) JOIN sides ON octet_length(payload) = 4 + 4 * side * side
    WHERE in_range AND hex(payload[1:4]) = printf('%08X', side * side)
),
current_records AS (
    SELECT * FROM valid_records QUALIFY row_number() OVER (PARTITION BY cell ORDER BY record_id DESC) = 1
),
record_samples AS (
    SELECT cell, lat, lon, side, (i // side)::INT AS r, (i % side)::INT AS c,
           ((('0x' || word)::BIGINT + 2147483648) % 4294967296 - 2147483648)::INT AS wide,
           ((('0x' || word)::BIGINT + 32768) % 65536 - 32768)::INT AS altitude
    FROM (
        SELECT cell, lat, lon, side, unnest(range(side * side)) AS i,
               unnest(regexp_extract_all(hex(payload), '.{8}')[2:]) AS word
        FROM current_records)
),
record_grids AS (
    SELECT cell, lat, lon, r // (side // 120) AS r, c // (side // 120) AS c, wide, altitude
    FROM record_samples s WHERE s.r % (side // 120) = 0 AND s.c % (side // 120) = 0
),
-- Altitudes below 0 look like 0, and those above 8001 like 8001.
colours AS (
    SELECT a, band, rgb, if(a BETWEEN 4001 AND 7999, '0xf6f6a2'::INT, rgb) AS stepped_rgb
    FROM (
        SELECT a,
               CASE WHEN a = 0 THEN 'water' WHEN a <= 4000 THEN 'low' WHEN a <= 8000 THEN 'high' ELSE 'error' END
                   AS band,
               CASE band
                   WHEN 'water' THEN '0x87cefa'::INT
                   WHEN 'low' THEN (22 * (4000 - a) + 246 * a + 2000) // 4000 * 65536
                                   + (100 * (4000 - a) + 246 * a + 2000) // 4000 * 256
                                   + (13 * (4000 - a) + 162 * a + 2000) // 4000
                   WHEN 'high' THEN (246 * (8000 - a) + 130 * (a - 4000) + 2000) // 4000 * 65536
                                    + (246 * (8000 - a) + 102 * (a - 4000) + 2000) // 4000 * 256
                                    + (162 * (8000 - a) + 40 * (a - 4000) + 2000) // 4000
                   ELSE '0xff4862'::INT
               END AS rgb
        FROM range(8002) altitudes(a))
),
coloured_world AS (SELECT world.*, band, rgb FROM world JOIN colours ON a = least(greatest(altitude, 0), 8001)),
levels(z, f) AS (VALUES (0, 1), (1, 2), (2, 4), (3, 8)),
mosaic_pixels AS (
    SELECT z, gy // (256 * f) AS tile_y, gx // (256 * f) AS tile_x, gy // f % 256 AS py, gx // f % 256 AS px,
           cell, path, band, rgb
    FROM coloured_world, levels WHERE gy % f = f // 2 AND gx % f = f // 2
),
packed_mosaic_tiles AS (
    SELECT z, tile_y, tile_x, concat_ws('/', z, tile_y, tile_x) AS row_key, 256 AS side, count(*) AS n_pixels,
           sum((gy // f % 256 * 256 + gx // f % 256 + 1) * rgb % 1000000007)::BIGINT AS checksum,
           count(DISTINCT cell)::INT AS n_cells
    FROM (
        SELECT *, (89 - lat) * 120 + r AS gy, (lon + 180) * 120 + c AS gx,
               gy // (256 * f) AS tile_y, gx // (256 * f) AS tile_x
        FROM record_grids JOIN colours ON a = least(greatest(altitude, 0), 8001), levels)
    WHERE r < 120 AND c < 120 AND gy % f = f // 2 AND gx % f = f // 2
    GROUP BY z, tile_y, tile_x
),
stacked_pixels AS (
    SELECT (lat + 90) * 121 + r AS y, (lon + 180) * 121 + c AS x, stepped_rgb
    FROM record_grids JOIN colours ON a = least(greatest(altitude, 0), 8001)
),
current_tiles AS (
    SELECT *, octet_length(png) AS n_bytes FROM stored_tiles
    QUALIFY row_number() OVER (PARTITION BY layer, z, tile_y, tile_x ORDER BY written_at DESC, version_id DESC) = 1
),
writes AS (
    SELECT *,
           regexp_full_match(row_key, '[+-]?[0-9]{1,9}/[+-]?[0-9]{1,9}/[+-]?[0-9]{1,9}') AS has_key,
           if(has_key, try_cast(split_part(row_key, '/', 1) AS INT), NULL) AS z,
           if(has_key, try_cast(split_part(row_key, '/', 2) AS INT), NULL) AS tile_y,
           if(has_key, try_cast(split_part(row_key, '/', 3) AS INT), NULL) AS tile_x,
           CASE WHEN row_key IS NULL OR row_key = '' THEN 'no_key'
                WHEN NOT has_key THEN 'bad_key'
                WHEN layer NOT IN ('cell', 'mosaic', 'mercator') THEN 'bad_layer'
                WHEN png IS NULL OR octet_length(png) = 0 THEN 'no_image'
                ELSE 'accepted' END AS verdict
    FROM (SELECT DISTINCT * FROM tile_writes)
),
accepted_writes AS (SELECT * FROM writes WHERE verdict = 'accepted'),
last_writes AS (
    SELECT *, count(*) OVER (PARTITION BY layer, z, tile_y, tile_x) AS n_writes FROM accepted_writes
    QUALIFY row_number() OVER (PARTITION BY layer, z, tile_y, tile_x ORDER BY written_at DESC, write_id DESC) = 1
),
urls AS (
    SELECT DISTINCT *,
           coalesce(regexp_full_match(z, '[+-]?[0-9]{1,9}') AND regexp_full_match(y, '[+-]?[0-9]{1,9}')
                    AND regexp_full_match(x, '[+-]?[0-9]{1,9}'), false) AS keyed
    FROM tile_requests
),
requests AS (
    SELECT *, z || '/' || tile_y || '/' || tile_x AS row_key,
           make_timestamp(epoch_us(requested_at))::DATE AS request_date
    FROM (
        SELECT request_id, requested_at, visitor_id, elapsed_ms, keyed, layer,
               CASE WHEN keyed THEN if(layer = 'cell', 1, try_cast(z AS INT)) END AS z,
               CASE WHEN keyed THEN if(layer = 'cell', 180 - try_cast(y AS INT), try_cast(y AS INT)) END AS tile_y,
               CASE WHEN keyed THEN try_cast(x AS INT) END AS tile_x
        FROM urls)
),
answered_requests AS (
    SELECT *, if(version_id IS NULL, 400, 200) AS status
    FROM requests LEFT JOIN current_tiles USING (layer, z, tile_y, tile_x)
),
usable_views AS (
    SELECT DISTINCT *, pow(2, z) AS f,
           if(layer = 'mosaic', (lon + 180) * 120 / f, (lon + 180) / 360 * (256 * f)) AS cx,
           if(layer = 'mosaic', (90 - lat) * 120 / f, (1 - asinh(tan(radians(lat))) / pi()) / 2 * (256 * f)) AS cy
    FROM viewports
    WHERE (layer = 'mosaic' AND z BETWEEN 0 AND 3 AND abs(lat) <= 90
           OR layer = 'mercator' AND z BETWEEN 0 AND 9 AND abs(lat) <= 85)
      AND abs(lon) <= 180 AND width BETWEEN 1 AND 8192 AND height BETWEEN 1 AND 8192
),
view_tiles AS (
    SELECT viewport_id, layer, z, tile_y::INT AS tile_y, tile_x::INT AS tile_x
    FROM (
        SELECT *, unnest(range(floor((cx - width / 2) / 256)::INT, ceil((cx + width / 2) / 256)::INT)) AS tile_x
        FROM (
            SELECT *, unnest(range(floor((cy - height / 2) / 256)::INT, ceil((cy + height / 2) / 256)::INT)) AS tile_y
            FROM usable_views))
    WHERE tile_y >= 0 AND tile_y < if(layer = 'mosaic', ceil(21600 / (256 * f)), f)
      AND tile_x >= 0 AND tile_x < if(layer = 'mosaic', ceil(43200 / (256 * f)), f)
)
