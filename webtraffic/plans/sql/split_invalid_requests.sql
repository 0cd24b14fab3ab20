SELECT request_id, timezone('UTC', received_at) AS received_at, ts IS NOT NULL AS valid
FROM requests
