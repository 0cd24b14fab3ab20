WITH daily AS (
  SELECT domain, day,
         count(DISTINCT visitor) FILTER (WHERE is_direct) AS direct_uniques,
         count(DISTINCT visitor) FILTER (WHERE NOT is_bot) AS uniques,
         count(*) FILTER (WHERE is_bot) AS bot_hits
  FROM hits
  GROUP BY domain, day
), recent AS (
  SELECT * FROM daily
  QUALIFY row_number() OVER (PARTITION BY domain ORDER BY day DESC) <= 90
), p AS (
  SELECT *, greatest(1, max(uniques) OVER (PARTITION BY domain)) AS peak FROM recent
)
SELECT domain, day, direct_uniques, uniques, bot_hits,
       ((2000 * direct_uniques + peak) // (2 * peak)) / 10.0 AS direct_pct,
       ((2000 * uniques + peak) // (2 * peak)) / 10.0 AS uniques_pct
FROM p
