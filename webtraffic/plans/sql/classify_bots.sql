-- ASCII-only lower-casing, plain substrings, browser prefix.
SELECT request_id, user_agent, (user_agent IS NULL OR user_agent = '' OR list_bool_or(list_transform(['bot', 'crawl', 'spider', 'slurp', 'archiver', 'curl', 'wget',
     'python-requests', 'python-urllib', 'httpclient', 'go-http', 'java/',
     'okhttp', 'libwww', 'headless', 'phantomjs', 'scrapy', 'apache-http',
     'facebookexternalhit', 'preview', 'monitor', 'uptime', 'pingdom',
     'ahrefs', 'semrush', 'mj12', 'dotbot', 'petalbot', 'bytespider',
     'gptbot', 'claudebot', 'ccbot', 'perplexity', 'dataprovider',
     'domain', 'seo', 'scanner', 'nuclei', 'zgrab', 'masscan'], lambda s: contains(translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), s))) OR NOT starts_with(translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'mozilla/')) AS is_bot FROM requests
