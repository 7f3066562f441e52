-- uses: normalize_cdrs, normalize_queue_stats, normalize_queue_splits, normalize_queues
WITH all_keys (table_name, key) AS (
  SELECT 'raw_cdrs', cdr_id FROM (FROM raw_cdrs UNION ALL BY NAME FROM normalize_cdrs)
  UNION ALL
  SELECT 'raw_queue_stats', concat_ws(', ', queue_id, date_start, date_end)
  FROM (FROM raw_queue_stats UNION ALL BY NAME FROM normalize_queue_stats)
  UNION ALL
  SELECT 'raw_queue_splits', concat_ws(', ', queue_id, interval_ts, period_type)
  FROM (FROM raw_queue_splits UNION ALL BY NAME FROM normalize_queue_splits)
  UNION ALL
  SELECT 'queue_config', queue_id FROM (FROM queue_config UNION ALL BY NAME FROM normalize_queues)
)
SELECT table_name, key, 'repeated_key' AS violation, count(*) AS n_rows
FROM all_keys
GROUP BY ALL
HAVING n_rows > 1
