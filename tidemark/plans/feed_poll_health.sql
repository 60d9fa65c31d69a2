-- Per feed and local day: responses, repeated rows, failures by kind, empty polls,
-- late landings (over an hour) and the longest gap between consecutive polls.
-- DuckDB SQL over the landed tables registered as views under their names.
WITH r AS (SELECT r.*, CAST(timezone(coalesce(f.timezone, 'America/Chicago'), r.run_ts) AS DATE) AS local_date
           FROM responses r LEFT JOIN feeds f USING (feed_id)),
n AS (SELECT feed_id, local_date, count(*) AS row_count FROM r GROUP BY feed_id, local_date),
d AS (SELECT DISTINCT ON (response_id) * FROM r ORDER BY response_id),
e AS (SELECT *, CASE WHEN body IS NULL THEN 'missing'
     WHEN NOT json_valid(body) THEN 'unparsable'
     WHEN json_type(body) <> 'OBJECT' THEN 'unparsable'
     WHEN list_contains(json_keys(body), 'error') THEN 'service' END AS error_kind FROM d),
k AS (SELECT *, CASE WHEN error_kind IS NULL AND json_type(body, '$.features') = 'ARRAY'
                     THEN json_array_length(body, '$.features') ELSE 0 END AS feature_count
      FROM e),
g AS (SELECT feed_id, local_date,
        epoch_us(run_ts) - lag(epoch_us(run_ts)) OVER (PARTITION BY feed_id, local_date ORDER BY run_ts, response_id) AS gap_us
      FROM k WHERE error_kind IS NULL)
SELECT k.feed_id, k.local_date, count(*) AS responses, any_value(n.row_count) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE error_kind = 'missing') AS missing,
  count(*) FILTER (WHERE error_kind = 'unparsable') AS unparsable,
  count(*) FILTER (WHERE error_kind = 'service') AS service,
  count(*) FILTER (WHERE error_kind IS NULL AND feature_count = 0) AS empty_polls,
  count(*) FILTER (WHERE epoch_us(landed_ts) - epoch_us(run_ts) > 3600000000) AS late_landings,
  (SELECT max(gap_us) FROM g WHERE g.feed_id = k.feed_id AND g.local_date = k.local_date) // 1000000 AS max_gap_seconds
FROM k JOIN n USING (feed_id, local_date) GROUP BY k.feed_id, k.local_date
