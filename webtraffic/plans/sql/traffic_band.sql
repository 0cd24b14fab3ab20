-- Report date 2025-03-31; bands after 30 days at 0 and 10 direct hits per week.
WITH per AS (
  SELECT domain,
         count(*) FILTER (WHERE is_direct) AS direct,
         CAST(greatest(1, DATE '2025-03-31' - min(day) + 1) AS BIGINT) AS days,
         count(*) FILTER (WHERE NOT is_bot AND path <> '/') AS deep_hits
  FROM hits GROUP BY domain
), r AS (
  SELECT *, ((140 * direct + days) // (2 * days)) / 10.0 AS direct_per_week FROM per
)
SELECT domain, days, direct_per_week, deep_hits,
       CASE WHEN days < 30 THEN 'measuring'
            WHEN direct_per_week = 0.0 THEN 'no_type_ins'
            WHEN direct_per_week < 10.0 THEN 'residual_awareness'
            WHEN deep_hits > 0 THEN 'history'
            ELSE 'type_ins_without_deep_paths' END AS band
FROM r
