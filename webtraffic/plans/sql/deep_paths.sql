WITH c AS (
  SELECT domain, path AS value, count(*) AS hits
  FROM hits WHERE NOT is_bot AND path <> '/' GROUP BY 1, 2
)
SELECT domain, value, hits FROM c
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY hits DESC, value) <= 25
