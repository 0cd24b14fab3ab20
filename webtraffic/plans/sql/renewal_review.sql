-- Direct visitor-days of the 365 days up to 2025-03-31 against the 365 days before.
WITH visits AS (
  SELECT DISTINCT domain, day, visitor FROM hits WHERE is_direct AND visitor IS NOT NULL
), figures AS (
  SELECT d.domain_id, d.domain,
    (SELECT min(day) FROM hits h WHERE h.domain = d.domain) AS first_day,
    (SELECT count(*) FROM visits v WHERE v.domain = d.domain
       AND v.day BETWEEN DATE '2024-04-01' AND DATE '2025-03-31') AS recent_direct,
    (SELECT count(*) FROM visits v WHERE v.domain = d.domain
       AND v.day BETWEEN DATE '2023-04-02' AND DATE '2024-03-31') AS earlier_direct
  FROM domains d
)
SELECT domain_id, domain, first_day, recent_direct,
  CASE WHEN first_day <= DATE '2023-04-02' THEN earlier_direct END AS earlier_direct,
  CASE WHEN first_day <= DATE '2023-04-02' THEN recent_direct - earlier_direct END AS change
FROM figures
