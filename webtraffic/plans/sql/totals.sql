-- Report date 2025-03-31; the weekly rate is rounded half up in integers.
WITH c AS (
  SELECT count(*) AS hits,
         count(*) FILTER (WHERE is_bot) AS bots,
         count(*) FILTER (WHERE is_direct) AS direct,
         count(DISTINCT visitor) FILTER (WHERE NOT is_bot) AS humans,
         min(day) AS first_day
  FROM hits
), d AS (
  SELECT *, CAST(coalesce(greatest(1, DATE '2025-03-31' - first_day + 1), 1) AS BIGINT) AS days FROM c
)
SELECT hits, bots, direct, humans, first_day, days,
       ((140 * direct + days) // (2 * days)) / 10.0 AS direct_per_week
FROM d
