SELECT request_id, row_key, status, if(status = 200, 'image/png', 'image/jpeg') AS content_type,
       coalesce(png, unhex('FFD8FFD9')) AS body
FROM answered_requests
