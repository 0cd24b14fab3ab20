-- The hour comes from epoch seconds, so no session time zone is involved.
WITH c AS (
  SELECT ((epoch_us(ts) // 1000000) % 86400) // 3600 AS hour, count(*) AS hits
  FROM hits
  WHERE NOT is_bot
  GROUP BY 1
)
SELECT r.range AS hour, coalesce(c.hits, 0) AS hits
FROM range(24) r
LEFT JOIN c ON c.hour = r.range
