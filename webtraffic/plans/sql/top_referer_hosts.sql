-- Host: after the first '://' up to '/', '?', '#' or ':', ASCII lower-cased.
WITH c AS (
  SELECT domain, referer, count(*) AS n
  FROM hits WHERE NOT is_bot AND referer <> '' GROUP BY 1, 2
), h AS (
  SELECT domain, n,
    CASE WHEN strpos(referer, '://') > 0 THEN
      translate(regexp_extract(substr(referer, strpos(referer, '://') + 3), '^([^/?#:]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    END AS host
  FROM c
), g AS (
  SELECT domain, host, CAST(sum(n) AS BIGINT) AS hits, count(*) AS referers FROM h GROUP BY 1, 2
)
SELECT domain, host, hits, referers FROM g
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY hits DESC, host NULLS FIRST) <= 25
