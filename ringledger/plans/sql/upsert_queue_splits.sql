-- uses: normalize_queue_splits
SELECT * EXCLUDE (ingested_at, target_date, response_id, pos)
FROM (FROM raw_queue_splits UNION ALL BY NAME FROM normalize_queue_splits)
QUALIFY row_number() OVER (
  PARTITION BY queue_id, interval_ts, period_type
  ORDER BY target_date DESC NULLS LAST, response_id DESC, pos DESC) = 1
