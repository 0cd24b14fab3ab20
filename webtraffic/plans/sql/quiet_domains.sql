WITH per AS (
  SELECT domain, count(*) AS hits, count(*) FILTER (WHERE is_bot) AS bots,
         count(*) FILTER (WHERE NOT is_bot) AS human_hits
  FROM hits GROUP BY domain
)
SELECT d.domain_id, d.domain, coalesce(per.hits, 0) AS hits, coalesce(per.bots, 0) AS bots
FROM domains d LEFT JOIN per ON per.domain = d.domain
WHERE coalesce(per.human_hits, 0) = 0
