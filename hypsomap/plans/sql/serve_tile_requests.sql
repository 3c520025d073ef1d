SELECT request_id, row_key, status, if(status = 200, 'image/png', 'image/jpeg') AS content_type, version_id,
       coalesce(n_bytes, 4) AS n_bytes, sha256(coalesce(png, unhex('FFD8FFD9'))) AS sha256
FROM answered_requests
