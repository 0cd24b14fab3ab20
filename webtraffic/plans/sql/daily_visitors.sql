SELECT day,
       count(DISTINCT visitor) FILTER (WHERE is_direct) AS direct_uniques,
       count(DISTINCT visitor) FILTER (WHERE NOT is_bot) AS uniques,
       count(*) FILTER (WHERE is_bot) AS bot_hits
FROM hits
GROUP BY day
