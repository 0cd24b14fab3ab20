WITH human AS (SELECT * FROM hits WHERE NOT is_bot),
marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY domain, day, visitor ORDER BY ts) > INTERVAL 30 MINUTE AS begins
    FROM human
),
numbered AS (
    SELECT *, sum(coalesce(begins, true)::INT) OVER (PARTITION BY domain, day, visitor ORDER BY ts) AS visit FROM marked
),
started AS (SELECT *, min(ts) OVER (PARTITION BY domain, day, visitor, visit) AS first_ts FROM numbered)
SELECT domain, day, visitor, min(ts), max(ts), count(*), count(DISTINCT path), bool_or(is_direct AND ts = first_ts)
FROM started
GROUP BY domain, day, visitor, visit
