WITH daily AS (
  SELECT domain, day,
         count(DISTINCT visitor) FILTER (WHERE is_direct) AS direct_uniques,
         count(DISTINCT visitor) FILTER (WHERE NOT is_bot) AS uniques,
         count(*) FILTER (WHERE is_bot) AS bot_hits
  FROM hits
  GROUP BY domain, day
)
SELECT domain, day, direct_uniques, uniques, bot_hits
FROM daily
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY day DESC) <= 90
