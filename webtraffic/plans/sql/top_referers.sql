SELECT referer AS value, count(*) AS hits
FROM hits
WHERE NOT is_bot AND referer <> ''
GROUP BY 1
ORDER BY hits DESC, value
LIMIT 25
