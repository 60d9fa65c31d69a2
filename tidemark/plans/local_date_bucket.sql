-- Each response's local calendar date in its feed's zone (America/Chicago when unknown).
-- DuckDB SQL over the landed tables registered as views under their names.
SELECT DISTINCT ON (r.response_id) r.response_id, r.feed_id, r.run_ts,
  CAST(timezone(coalesce(f.timezone, 'America/Chicago'), r.run_ts) AS DATE) AS local_date
FROM responses r LEFT JOIN feeds f USING (feed_id) ORDER BY r.response_id
