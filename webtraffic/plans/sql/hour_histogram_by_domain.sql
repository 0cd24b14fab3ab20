WITH c AS (
  SELECT domain, ((epoch_us(ts) // 1000000) % 86400) // 3600 AS hour, count(*) AS hits
  FROM hits
  WHERE NOT is_bot
  GROUP BY 1, 2
), d AS (SELECT DISTINCT domain FROM hits)
SELECT d.domain, r.range AS hour, coalesce(c.hits, 0) AS hits
FROM d CROSS JOIN range(24) r
LEFT JOIN c ON c.domain IS NOT DISTINCT FROM d.domain AND c.hour = r.range
