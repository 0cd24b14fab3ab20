WITH settings AS (
  SELECT domain AS s_domain,
         CASE WHEN stats_token IS NOT NULL AND stats_token <> '' AND NOT starts_with(stats_token, 'CHANGE_ME')
              THEN stats_token END AS token,
         coalesce(behind_proxy, false) AS trusted
  FROM domains
), r AS (
  SELECT q.*, s.token, coalesce(s.trusted, false) AS trusted
  FROM requests q LEFT JOIN settings s ON s.s_domain = q.domain
)
SELECT request_id,
  coalesce(CASE WHEN trusted THEN nullif(cf_connecting_ip, '') END, nullif(remote_addr, ''), '0.0.0.0') AS client_ip
FROM r
