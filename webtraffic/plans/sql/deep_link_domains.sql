-- Report date 2025-03-31; at least 10.0 direct hits per week.
WITH per AS (
  SELECT domain,
         count(*) FILTER (WHERE is_direct) AS direct,
         min(day) AS first_day,
         count(*) FILTER (WHERE NOT is_bot AND path <> '/') AS deep_hits,
         count(DISTINCT path) FILTER (WHERE NOT is_bot AND path <> '/') AS deep_paths
  FROM hits GROUP BY domain
), r AS (
  SELECT *, CAST(greatest(1, DATE '2025-03-31' - first_day + 1) AS BIGINT) AS days FROM per
)
SELECT domain, ((140 * direct + days) // (2 * days)) / 10.0 AS direct_per_week, deep_hits, deep_paths
FROM r
WHERE ((140 * direct + days) // (2 * days)) / 10.0 >= 10.0 AND deep_hits > 0
