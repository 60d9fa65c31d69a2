-- Responses split into polls and failures: one row per response_id with the failure kind,
-- the error code when it is an integer and the error message as text.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH d AS (SELECT DISTINCT ON (response_id) response_id, feed_id, run_ts, body FROM responses ORDER BY response_id),
k AS (SELECT *, CASE WHEN body IS NULL THEN 'missing'
     WHEN NOT json_valid(body) THEN 'unparsable'
     WHEN json_type(body) <> 'OBJECT' THEN 'unparsable'
     WHEN list_contains(json_keys(body), 'error') THEN 'service' END AS error_kind FROM d)
SELECT response_id, feed_id, run_ts, error_kind IS NULL AS is_poll, error_kind,
  CASE WHEN error_kind = 'service' AND json_type(body, '$.error.code') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(body, '$.error.code') AS INTEGER) END AS error_code,
  CASE WHEN error_kind = 'service' THEN
       CASE WHEN json_type(body, '$.error.message') = 'VARCHAR' THEN json_extract_string(body, '$.error.message')
            WHEN json_type(body, '$.error.message') IN ('NULL') THEN NULL
            ELSE CAST(json_extract(body, '$.error.message') AS VARCHAR) END END AS error_message
FROM k
