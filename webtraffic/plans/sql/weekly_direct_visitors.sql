WITH daily AS (
  SELECT domain, day,
         count(DISTINCT visitor) FILTER (WHERE is_direct) AS direct_uniques,
         count(DISTINCT visitor) FILTER (WHERE NOT is_bot) AS uniques
  FROM hits
  GROUP BY domain, day
)
SELECT domain, CAST(date_trunc('week', day) AS DATE) AS week_start,
       CAST(sum(direct_uniques) AS BIGINT) AS direct_visitors,
       CAST(sum(uniques) AS BIGINT) AS visitors,
       count(*) AS days_with_data
FROM daily
GROUP BY 1, 2
