-- Report views: the last 'stats' parameter, decoded, equals a usable domain token.
WITH settings AS (
  SELECT domain AS s_domain,
         CASE WHEN stats_token IS NOT NULL AND stats_token <> '' AND NOT starts_with(stats_token, 'CHANGE_ME')
              THEN stats_token END AS token,
         coalesce(behind_proxy, false) AS trusted
  FROM domains
), r AS (
  SELECT q.*, s.token, coalesce(s.trusted, false) AS trusted
  FROM requests q LEFT JOIN settings s ON s.s_domain = q.domain
), p AS (
  SELECT *,
    CASE WHEN token IS NOT NULL AND strpos(request_uri, '?') > 0 THEN
      list_filter(string_split(substr(request_uri, strpos(request_uri, '?') + 1), '&'),
                  lambda x: (CASE WHEN regexp_matches(split_part(x, '=', 1), '%($|.$|[^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f])') THEN NULL ELSE try(url_decode(replace(split_part(x, '=', 1), '+', ' '))) END) = 'stats')[-1]
    END AS stats_param
  FROM r
), v AS (
  SELECT *,
    CASE WHEN stats_param IS NULL THEN NULL
         WHEN strpos(stats_param, '=') = 0 THEN ''
         ELSE substr(stats_param, strpos(stats_param, '=') + 1) END AS stats_raw
  FROM p
)
SELECT request_id, timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at, domain, remote_addr,
       cf_connecting_ip, host, request_uri, referer, user_agent, accept_language
FROM v
WHERE NOT coalesce((CASE WHEN regexp_matches(stats_raw, '%($|.$|[^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f])') THEN NULL ELSE try(url_decode(replace(stats_raw, '+', ' '))) END) = token, false)
