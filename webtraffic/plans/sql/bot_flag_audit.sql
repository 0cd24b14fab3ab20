-- Today's bot rule: ASCII-only lower-casing, 40 plain substrings, browser prefix.
WITH r AS (
  SELECT *, lower_ua AS l FROM (
    SELECT *, translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_ua FROM hits
  )
), f AS (
  SELECT *,
    CASE WHEN user_agent IS NULL OR user_agent = '' THEN true
         ELSE (list_bool_or(list_transform(
                 ['bot', 'crawl', 'spider', 'slurp', 'archiver', 'curl', 'wget',
                  'python-requests', 'python-urllib', 'httpclient', 'go-http', 'java/',
                  'okhttp', 'libwww', 'headless', 'phantomjs', 'scrapy', 'apache-http',
                  'facebookexternalhit', 'preview', 'monitor', 'uptime', 'pingdom',
                  'ahrefs', 'semrush', 'mj12', 'dotbot', 'petalbot', 'bytespider',
                  'gptbot', 'claudebot', 'ccbot', 'perplexity', 'dataprovider',
                  'domain', 'seo', 'scanner', 'nuclei', 'zgrab', 'masscan'],
                 lambda s: contains(l, s)))
               OR NOT starts_with(l, 'mozilla/'))
    END AS rule_is_bot
  FROM r
)
SELECT request_id, domain, day, user_agent, is_bot, rule_is_bot,
       coalesce(octet_length(encode(user_agent)) BETWEEN 497 AND 500, false) AS cut
FROM f
WHERE is_bot IS DISTINCT FROM rule_is_bot
