SELECT request_id, keyed AS valid,
       CASE WHEN keyed THEN concat_ws('/', 1, 180 - try_cast(y AS INT), try_cast(x AS INT)) END AS row_key
FROM urls
