-- uses: filter_single_day_stats, filter_day_splits
WITH covered AS (
  SELECT queue_id, 'stats' AS feed, call_date FROM filter_single_day_stats
  UNION SELECT queue_id, 'splits', call_date FROM filter_day_splits
), expected AS (
  SELECT *, unnest((
    SELECT generate_series(min(call_date), max(call_date), INTERVAL 1 DAY) FROM covered
  ))::DATE AS call_date
  FROM (SELECT *, unnest(['stats', 'splits']) AS feed FROM tracked_queues)
), missing AS (
  SELECT
    *, call_date - (row_number() OVER (PARTITION BY queue_id, feed ORDER BY call_date))::INT AS run
  FROM expected ANTI JOIN covered USING (queue_id, feed, call_date)
)
SELECT
  queue_id, feed, min(call_date) AS first_date, max(call_date) AS last_date, count(*) AS n_days,
  centre_id
FROM missing
GROUP BY queue_id, feed, centre_id, run
