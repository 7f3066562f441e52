-- uses: listed_records
WITH given AS (
  SELECT
    *,
    coalesce(record -> 'interval', record -> 'timestamp', to_json(target_date)) ->> '$' AS moment,
    coalesce(record -> 'volume', record -> 'count', '0'::JSON) ->> '$' AS amount
  FROM listed_records
  WHERE feed = 'splits' AND json_type(record) = 'OBJECT'
)
SELECT
  queue_id,
  queue_label,
  try_cast(regexp_replace(moment, '(:[\d.]+)(Z|[+-][\d:]+)$', '\1') AS TIMESTAMP) AS interval_ts,
  try_cast(round_even(try_cast(amount AS DOUBLE), 0) AS INT) AS volume,
  'day' AS period_type,
  target_date,
  response_id,
  pos
FROM given JOIN tracked_queues USING (queue_id)
WHERE interval_ts IS NOT NULL AND (volume IS NOT NULL OR amount IS NULL)
