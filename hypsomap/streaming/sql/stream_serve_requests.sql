SELECT request_id, requested_at, layer, row_key, status, version_id, n_bytes FROM answered_requests
