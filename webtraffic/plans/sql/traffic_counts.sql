SELECT count(*) AS hits,
       count(*) FILTER (WHERE is_bot) AS bots,
       count(*) FILTER (WHERE is_direct) AS direct,
       count(DISTINCT visitor) FILTER (WHERE NOT is_bot) AS humans,
       min(day) AS first_day
FROM hits
