WITH typed AS (SELECT DISTINCT domain, day, visitor FROM hits WHERE is_direct AND domain IS NOT NULL),
totals AS (SELECT domain, count(*) AS visitors FROM typed GROUP BY domain)
SELECT a.domain, b.domain, count(*), any_value(ta.visitors), any_value(tb.visitors)
FROM typed a
JOIN typed b ON a.day = b.day AND a.visitor = b.visitor AND a.domain < b.domain
JOIN totals ta ON ta.domain = a.domain
JOIN totals tb ON tb.domain = b.domain
GROUP BY a.domain, b.domain
