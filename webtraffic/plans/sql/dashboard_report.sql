-- Report date 2025-03-31; 90 recent days, 25 referrers and paths per domain.
WITH t AS (
  SELECT domain, count(*) AS hits,
         count(*) FILTER (WHERE is_bot) AS bots,
         count(*) FILTER (WHERE is_direct) AS direct,
         count(DISTINCT visitor) FILTER (WHERE NOT is_bot) AS humans,
         CAST(greatest(1, DATE '2025-03-31' - min(day) + 1) AS BIGINT) AS days
  FROM hits GROUP BY domain
), totals AS (
  SELECT *, ((140 * direct + days) // (2 * days)) / 10.0 AS direct_per_week FROM t
), daily AS (
  SELECT domain, day,
         count(DISTINCT visitor) FILTER (WHERE is_direct) AS direct_uniques,
         count(DISTINCT visitor) FILTER (WHERE NOT is_bot) AS uniques,
         count(*) FILTER (WHERE is_bot) AS bot_hits
  FROM hits GROUP BY domain, day
  QUALIFY row_number() OVER (PARTITION BY domain ORDER BY day DESC) <= 90
), dp AS (
  SELECT *, greatest(1, max(uniques) OVER (PARTITION BY domain)) AS peak FROM daily
), ref_counts AS (
  SELECT domain, referer AS value, count(*) AS hits
  FROM hits WHERE NOT is_bot AND referer <> '' GROUP BY 1, 2
), refs AS (
  SELECT * FROM ref_counts
  QUALIFY row_number() OVER (PARTITION BY domain ORDER BY hits DESC, value) <= 25
), path_counts AS (
  SELECT domain, path AS value, count(*) AS hits
  FROM hits WHERE NOT is_bot GROUP BY 1, 2
), paths AS (
  SELECT * FROM path_counts
  QUALIFY row_number() OVER (PARTITION BY domain ORDER BY hits DESC, value) <= 25
), hc AS (
  SELECT domain, ((epoch_us(ts) // 1000000) % 86400) // 3600 AS hour, count(*) AS hits
  FROM hits WHERE NOT is_bot GROUP BY 1, 2
), hours AS (
  SELECT d.domain, r.range AS hour, coalesce(hc.hits, 0) AS hits
  FROM (SELECT DISTINCT domain FROM hits) d CROSS JOIN range(24) r
  LEFT JOIN hc ON hc.domain IS NOT DISTINCT FROM d.domain AND hc.hour = r.range
), hp AS (
  SELECT *, greatest(1, max(hits) OVER (PARTITION BY domain)) AS peak FROM hours
)
SELECT 'totals' AS section, tt.domain, CAST(NULL AS VARCHAR) AS item, m.metric, m.value
FROM totals tt, LATERAL (VALUES ('hits', CAST(tt.hits AS DOUBLE)), ('bots', tt.bots), ('direct', tt.direct),
                             ('humans', tt.humans), ('days', tt.days), ('direct_per_week', tt.direct_per_week)) m(metric, value)
UNION ALL
SELECT 'daily', domain, strftime(day, '%Y-%m-%d'), m.metric, m.value
FROM dp, LATERAL (VALUES ('direct_uniques', CAST(direct_uniques AS DOUBLE)), ('uniques', uniques),
                         ('bot_hits', bot_hits),
                         ('direct_pct', ((2000 * direct_uniques + peak) // (2 * peak)) / 10.0),
                         ('uniques_pct', ((2000 * uniques + peak) // (2 * peak)) / 10.0)) m(metric, value)
UNION ALL
SELECT 'referers', refs.domain, refs.value, 'hits', CAST(refs.hits AS DOUBLE) FROM refs
UNION ALL
SELECT 'paths', paths.domain, paths.value, 'hits', CAST(paths.hits AS DOUBLE) FROM paths
UNION ALL
SELECT 'hours', hp.domain, CAST(hp.hour AS VARCHAR), m.metric, m.value
FROM hp, LATERAL (VALUES ('hits', CAST(hp.hits AS DOUBLE)),
                         ('hits_pct', ((2000 * hp.hits + hp.peak) // (2 * hp.peak)) / 10.0)) m(metric, value)
