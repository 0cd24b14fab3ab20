-- Report date 2025-03-31, the jobs' default.
SELECT domain, min(day) AS first_day,
       CAST(greatest(1, DATE '2025-03-31' - min(day) + 1) AS BIGINT) AS days
FROM hits
GROUP BY domain
