-- Polls that landed after a newer poll of the same feed, and by how many whole seconds.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH d AS (SELECT DISTINCT ON (response_id) * FROM responses ORDER BY response_id),
p AS (SELECT * FROM d WHERE (CASE WHEN body IS NULL THEN 'missing'
     WHEN NOT json_valid(body) THEN 'unparsable'
     WHEN json_type(body) <> 'OBJECT' THEN 'unparsable'
     WHEN list_contains(json_keys(body), 'error') THEN 'service' END) IS NULL),
w AS (SELECT *, max(run_ts) OVER (PARTITION BY feed_id ORDER BY landed_ts, response_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM p)
SELECT response_id, feed_id, run_ts, landed_ts, coalesce(ahead > run_ts, false) AS late,
  CASE WHEN ahead > run_ts THEN (epoch_us(ahead) - epoch_us(run_ts)) // 1000000 END AS behind_seconds
FROM w
