SELECT request_id,
       make_timestamp(epoch_us(ts) // 1000000 * 1000000) AS ts_second,
       DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day,
       CAST(((epoch_us(ts) // 1000000) % 86400) // 3600 AS INTEGER) AS hour
FROM requests
WHERE ts IS NOT NULL
