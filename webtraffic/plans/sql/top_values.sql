-- Paths, 25 per domain, ranked with ties by ascending value.
WITH c AS (
  SELECT domain, path AS value, count(*) AS hits
  FROM hits WHERE NOT is_bot GROUP BY 1, 2
)
SELECT domain, value, hits,
       CAST(row_number() OVER (PARTITION BY domain ORDER BY hits DESC, value) AS INTEGER) AS rank
FROM c
QUALIFY rank <= 25
