-- Of the valid lines with one request id, the earliest received; all valid lines without an id.
WITH valid AS (
SELECT line_id, collector,
  TRY_CAST(json_extract(line, '$.request_id') AS BIGINT) AS request_id,
  make_timestamp(TRY_CAST(json_extract(line, '$.ts') AS BIGINT) * 1000000) AS ts,
  timezone('UTC', received_at) AS received_at,
  json_extract_string(line, '$.domain') AS domain,
  json_extract_string(line, '$.remote_addr') AS remote_addr,
  json_extract_string(line, '$.cf_connecting_ip') AS cf_connecting_ip,
  json_extract_string(line, '$.host') AS host,
  json_extract_string(line, '$.request_uri') AS request_uri,
  json_extract_string(line, '$.referer') AS referer,
  json_extract_string(line, '$.user_agent') AS user_agent,
  json_extract_string(line, '$.accept_language') AS accept_language
FROM mirrored_lines
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_type(line, '$.ts') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract(line, '$.ts') AS BIGINT) BETWEEN -62135596800 AND 253402300799
    AND coalesce(json_type(line, '$.request_id'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(line, '$.domain'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(line, '$.remote_addr'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(line, '$.cf_connecting_ip'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(line, '$.host'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(line, '$.request_uri'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(line, '$.referer'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(line, '$.user_agent'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(line, '$.accept_language'), 'NULL') IN ('NULL', 'VARCHAR')
)
SELECT * FROM valid
QUALIFY request_id IS NULL OR row_number() OVER (PARTITION BY request_id ORDER BY received_at, line_id) = 1
