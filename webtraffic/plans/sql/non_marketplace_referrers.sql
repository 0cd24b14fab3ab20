-- A host matches a listed host, or is a subdomain of one.
WITH c AS (
  SELECT domain, referer AS value, count(*) AS hits
  FROM hits WHERE NOT is_bot AND referer <> '' GROUP BY 1, 2
), h AS (
  SELECT *,
    CASE WHEN strpos(value, '://') > 0 THEN
      translate(regexp_extract(substr(value, strpos(value, '://') + 3), '^([^/?#:]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    END AS host
  FROM c
)
SELECT domain, value, hits FROM h
WHERE host IS NULL OR NOT EXISTS (
  SELECT 1 FROM marketplaces m WHERE h.host = m.host OR ends_with(h.host, '.' || m.host)
)
