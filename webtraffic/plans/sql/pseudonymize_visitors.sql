-- Recording rule with the jobs' defaults: public salt (its HMAC pads below), report date 2025-03-31.
WITH settings AS (
  SELECT domain AS s_domain,
         CASE WHEN stats_token IS NOT NULL AND stats_token <> '' AND NOT starts_with(stats_token, 'CHANGE_ME')
              THEN stats_token END AS token,
         coalesce(behind_proxy, false) AS trusted
  FROM domains
), r AS (
  SELECT q.*, s.token, coalesce(s.trusted, false) AS trusted
  FROM requests q LEFT JOIN settings s ON s.s_domain = q.domain
), d AS (
  SELECT request_id, DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day,
    coalesce(CASE WHEN trusted THEN nullif(cf_connecting_ip, '') END, nullif(remote_addr, ''), '0.0.0.0') AS client_ip
  FROM r WHERE ts IS NOT NULL
)
SELECT request_id, day,
  substr(sha256(from_hex('2b393e282e3d3a3a353f712c293e30353f712e392c332e2835323b712f3d30285c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c')
    || unhex(sha256(from_hex('41535442445750505f551b4643545a5f551b4453465944425f58511b45575a423636363636363636363636363636363636363636363636363636363636363636') || encode(client_ip || '|' || strftime(day, '%Y-%m-%d'))))), 1, 16) AS visitor
FROM d
