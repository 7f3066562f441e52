-- The count can only be at its highest when a call or a date begins.
-- uses: centre_calls
WITH pieces AS (
  SELECT centre_id, start_time, end_time,
    unnest(range(call_date::TIMESTAMP, end_time, INTERVAL 1 DAY))::DATE AS call_date
  FROM centre_calls
  WHERE end_time > start_time
), instants AS (
  SELECT DISTINCT centre_id, call_date, greatest(start_time, call_date::TIMESTAMP) AS instant
  FROM pieces
), levels AS (
  SELECT centre_id, call_date, count(*) AS peak_calls, instant AS peak_at
  FROM instants JOIN pieces USING (centre_id, call_date)
  WHERE start_time <= instant AND instant < end_time
  GROUP BY ALL
)
SELECT DISTINCT ON (centre_id, call_date) * FROM levels ORDER BY peak_calls DESC, peak_at
