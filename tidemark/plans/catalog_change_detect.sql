-- Polls that change their feed-day's catalog: the day's first poll, a poll with reports,
-- or the poll right after one with reports.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH d AS (SELECT DISTINCT ON (response_id) * FROM responses ORDER BY response_id),
p AS (SELECT d.*, CAST(timezone(coalesce(f.timezone, 'America/Chicago'), d.run_ts) AS DATE) AS local_date,
        CASE WHEN json_type(body, '$.features') = 'ARRAY' THEN json_array_length(body, '$.features') ELSE 0 END AS feature_count
      FROM d LEFT JOIN feeds f USING (feed_id)
      WHERE (CASE WHEN body IS NULL THEN 'missing'
     WHEN NOT json_valid(body) THEN 'unparsable'
     WHEN json_type(body) <> 'OBJECT' THEN 'unparsable'
     WHEN list_contains(json_keys(body), 'error') THEN 'service' END) IS NULL)
SELECT response_id, feed_id, run_ts, local_date,
  row_number() OVER w = 1 OR feature_count > 0 OR coalesce(lag(feature_count) OVER w > 0, false) AS catalog_changed
FROM p WINDOW w AS (PARTITION BY feed_id, local_date ORDER BY run_ts, response_id)
