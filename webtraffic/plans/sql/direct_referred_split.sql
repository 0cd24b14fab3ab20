-- Newest 14 days per domain, bars 40 units wide.
WITH daily AS (
  SELECT domain, day,
         count(DISTINCT visitor) FILTER (WHERE is_direct) AS direct_uniques,
         count(DISTINCT visitor) FILTER (WHERE NOT is_bot) AS uniques
  FROM hits
  GROUP BY domain, day
), recent AS (
  SELECT * FROM daily
  QUALIFY row_number() OVER (PARTITION BY domain ORDER BY day DESC) <= 14
), p AS (
  SELECT *, uniques - direct_uniques AS referred_uniques,
         greatest(1, max(uniques) OVER (PARTITION BY domain)) AS peak
  FROM recent
)
SELECT domain, day, direct_uniques, uniques, referred_uniques,
       (80 * direct_uniques + peak) // (2 * peak) AS direct_units,
       (80 * referred_uniques + peak) // (2 * peak) AS referred_units
FROM p
