SELECT request_id, timezone('UTC', ts) AS ts,
  coalesce(nullif(remote_addr, ''), '0.0.0.0') AS remote_addr,
  coalesce(nullif(cf_connecting_ip, ''), '') AS cf_connecting_ip,
  coalesce(nullif(host, ''), '') AS host,
  coalesce(nullif(request_uri, ''), '/') AS request_uri,
  coalesce(nullif(referer, ''), '') AS referer,
  coalesce(nullif(user_agent, ''), '') AS user_agent,
  coalesce(nullif(accept_language, ''), '') AS accept_language
FROM requests
