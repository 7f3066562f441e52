-- uses: infer_queue_label, filter_day_splits
WITH known AS (
  SELECT queue_id FROM queue_config
  UNION SELECT queue_id FROM tracked_queues
  UNION SELECT queue_id FROM raw_queue_splits
)
SELECT
  queue_id,
  queue_label AS configured_label,
  inferred_label,
  (SELECT ifnull(sum(volume), 0) FROM filter_day_splits s WHERE s.queue_id = known.queue_id)::BIGINT
    AS total_volume,
  CASE
    WHEN inferred_label IS NULL THEN 'not_in_directory'
    WHEN queue_label IS NULL THEN 'untracked'
    WHEN queue_label = inferred_label THEN 'agrees'
    ELSE 'label_differs' END AS finding
FROM known LEFT JOIN tracked_queues USING (queue_id) LEFT JOIN infer_queue_label USING (queue_id)
