WITH daily AS (
    SELECT domain, day, count(DISTINCT visitor) AS visitors FROM hits WHERE domain IS NOT NULL GROUP BY domain, day
),
gaps AS (
    SELECT domain, day + 1 AS gap_start,
           coalesce(lead(day) OVER (PARTITION BY domain ORDER BY day) - 1, (SELECT max(day) FROM daily)) AS gap_end
    FROM daily
)
SELECT g.domain, gap_start, gap_end, gap_end - gap_start + 1 AS days, sum(visitors)
FROM gaps g JOIN daily d ON d.domain = g.domain AND d.day < gap_start AND d.day >= gap_start - (gap_end - gap_start + 1)::INT
WHERE gap_end >= gap_start
GROUP BY g.domain, gap_start, gap_end
HAVING sum(visitors) >= 10
