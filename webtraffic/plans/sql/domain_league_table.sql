-- Report date 2025-03-31; rank by weekly direct hits, ties by domain.
WITH per AS (
  SELECT domain, count(*) AS hits,
         count(*) FILTER (WHERE is_direct) AS direct,
         count(DISTINCT visitor) FILTER (WHERE NOT is_bot) AS humans,
         min(day) AS first_day
  FROM hits WHERE domain IS NOT NULL GROUP BY domain
), t AS (
  SELECT d.domain_id, d.domain,
         coalesce(per.hits, 0) AS hits, coalesce(per.direct, 0) AS direct,
         coalesce(per.humans, 0) AS humans, per.first_day,
         CAST(coalesce(greatest(1, DATE '2025-03-31' - per.first_day + 1), 1) AS BIGINT) AS days
  FROM domains d LEFT JOIN per ON per.domain = d.domain
), r AS (
  SELECT *, ((140 * direct + days) // (2 * days)) / 10.0 AS direct_per_week FROM t
)
SELECT domain_id, domain, hits, direct, humans, first_day, days, direct_per_week,
       CAST(row_number() OVER (ORDER BY direct_per_week DESC, domain) AS INTEGER) AS rank
FROM r
