-- The portfolio domain with the smallest domain_id; 14 newest days, 40-unit bars, report date 2025-03-31.
WITH mine AS (
  SELECT * FROM hits WHERE domain = (SELECT domain FROM domains ORDER BY domain_id LIMIT 1)
), daily AS (
  SELECT day,
         count(DISTINCT visitor) FILTER (WHERE is_direct) AS direct_uniques,
         count(DISTINCT visitor) FILTER (WHERE NOT is_bot) AS uniques
  FROM mine GROUP BY day
  QUALIFY row_number() OVER (ORDER BY day DESC) <= 14
), split AS (
  SELECT *, uniques - direct_uniques AS referred_uniques,
         greatest(1, max(uniques) OVER ()) AS peak
  FROM daily
), t AS (
  SELECT count(*) AS hits,
         count(*) FILTER (WHERE is_bot) AS bots,
         count(*) FILTER (WHERE is_direct) AS direct,
         count(DISTINCT visitor) FILTER (WHERE NOT is_bot) AS humans,
         min(day) AS first_day,
         CAST(greatest(1, DATE '2025-03-31' - min(day) + 1) AS BIGINT) AS days_measured
  FROM mine
)
SELECT day, direct_uniques, uniques, referred_uniques,
       (80 * direct_uniques + peak) // (2 * peak) AS direct_units,
       (80 * referred_uniques + peak) // (2 * peak) AS referred_units,
       t.hits, t.bots, t.direct, t.humans, t.first_day, t.days_measured,
       ((140 * t.direct + t.days_measured) // (2 * t.days_measured)) / 10.0 AS direct_per_week
FROM split, t
