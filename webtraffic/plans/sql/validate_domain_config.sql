SELECT domain_id, domain,
       coalesce(stats_token IS NOT NULL AND stats_token <> '' AND NOT starts_with(stats_token, 'CHANGE_ME'), false) AS token_ok
FROM domains
