WITH d AS (
  SELECT request_id,
    coalesce(nullif(host, ''), '') AS host,
    coalesce(nullif(request_uri, ''), '/') AS request_uri,
    coalesce(nullif(referer, ''), '') AS referer,
    coalesce(nullif(user_agent, ''), '') AS user_agent,
    coalesce(nullif(accept_language, ''), '') AS accept_language
  FROM requests
)
SELECT request_id, CASE WHEN strlen(host) <= 255 THEN host ELSE left(host, CAST(list_max(list_filter(range(0, 256), lambda k: strlen(left(host, k)) <= 255)) AS BIGINT)) END AS host,
  CASE WHEN strlen(request_uri) <= 500 THEN request_uri ELSE left(request_uri, CAST(list_max(list_filter(range(0, 501), lambda k: strlen(left(request_uri, k)) <= 500)) AS BIGINT)) END AS path,
  CASE WHEN strlen(referer) <= 500 THEN referer ELSE left(referer, CAST(list_max(list_filter(range(0, 501), lambda k: strlen(left(referer, k)) <= 500)) AS BIGINT)) END AS referer,
  CASE WHEN strlen(user_agent) <= 500 THEN user_agent ELSE left(user_agent, CAST(list_max(list_filter(range(0, 501), lambda k: strlen(left(user_agent, k)) <= 500)) AS BIGINT)) END AS user_agent,
  CASE WHEN strlen(accept_language) <= 100 THEN accept_language ELSE left(accept_language, CAST(list_max(list_filter(range(0, 101), lambda k: strlen(left(accept_language, k)) <= 100)) AS BIGINT)) END AS language
FROM d
