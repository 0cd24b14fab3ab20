SELECT path AS value, count(*) AS hits
FROM hits
WHERE NOT is_bot
GROUP BY 1
ORDER BY hits DESC, value
LIMIT 25
