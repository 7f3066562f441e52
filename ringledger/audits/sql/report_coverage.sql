-- uses: queue_day_grid, unwrapped_responses, typed_stats
WITH answers AS (
  SELECT feed, queue_id, target_date, if(
    feed = 'stats', response_id IN (SELECT response_id FROM typed_stats), content IS NOT NULL) AS ok
  FROM unwrapped_responses
)
SELECT
  queue_id, target_date, feed, queue_label, window_start, window_end, batch_id,
  count(ok) AS n_responses,
  CASE WHEN count(ok) = 0 THEN 'missing' WHEN bool_or(ok) THEN 'ok' ELSE 'failed' END AS status
FROM (SELECT *, unnest(['stats', 'splits']) AS feed FROM queue_day_grid)
LEFT JOIN answers USING (queue_id, target_date, feed)
GROUP BY ALL
