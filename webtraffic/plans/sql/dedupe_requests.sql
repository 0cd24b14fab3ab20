SELECT DISTINCT request_id, timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at, domain,
       remote_addr, cf_connecting_ip, host, request_uri, referer, user_agent, accept_language
FROM requests
