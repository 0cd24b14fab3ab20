WITH daily AS (
  SELECT domain, day,
         count(DISTINCT visitor) FILTER (WHERE is_direct) AS direct_unique_visitors,
         count(DISTINCT visitor) FILTER (WHERE NOT is_bot) AS unique_visitors,
         count(*) FILTER (WHERE is_bot) AS filtered_bot_hits
  FROM hits
  GROUP BY domain, day
)
SELECT domain, day, direct_unique_visitors, unique_visitors, filtered_bot_hits
FROM daily
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY day DESC) <= 3650
ORDER BY domain, day
