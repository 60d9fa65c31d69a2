-- Each response's feed zone and its UTC offset at run_ts, in whole minutes.
-- DuckDB SQL over the landed tables registered as views under their names.
SELECT DISTINCT ON (r.response_id) r.response_id, r.feed_id, r.run_ts,
  coalesce(f.timezone, 'America/Chicago') AS zone,
  CAST(round((epoch_us(timezone(coalesce(f.timezone, 'America/Chicago'), r.run_ts)) - epoch_us(r.run_ts)) / 60000000.0) AS INTEGER) AS offset_minutes
FROM responses r LEFT JOIN feeds f USING (feed_id) ORDER BY r.response_id
