WITH requests AS (
  SELECT queue_id, unnest((
    SELECT generate_series(min(target_date), max(target_date), INTERVAL 1 DAY) FROM cdr_pages
  ))::DATE AS target_date, queue_label
  FROM tracked_queues
)
SELECT
  *,
  target_date + TIME '08:00:00' AS window_start,
  target_date + TIME '16:59:59' AS window_end,
  'daily-' || target_date AS batch_id
FROM requests
