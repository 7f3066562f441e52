-- uses: filter_single_day_stats
WITH volumes AS (
  SELECT
    queue_id,
    interval_ts::DATE AS call_date,
    (sum(volume) FILTER (period_type = 'day'))::BIGINT AS day_volume,
    (sum(volume) FILTER (period_type = 'hour'))::BIGINT AS hour_volume
  FROM raw_queue_splits
  WHERE period_type IN ('day', 'hour')
  GROUP BY ALL
), sides AS (
  SELECT queue_id, call_date, calls_offered::BIGINT AS stats_offered, day_volume, hour_volume,
    [calls_offered, day_volume, hour_volume] AS counts
  FROM filter_single_day_stats FULL JOIN volumes USING (queue_id, call_date)
)
SELECT
  * EXCLUDE (counts),
  if(list_count(counts) >= 2, list_max(counts) - list_min(counts), NULL) AS spread,
  CASE WHEN spread = 0 THEN 'agree' WHEN spread > 0 THEN 'differ' ELSE 'unchecked' END AS status
FROM sides
