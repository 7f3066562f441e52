-- uses: filter_single_day_stats
WITH sums AS (
  SELECT
    r.queue_id, r.date_start, r.date_end, r.calls_offered, r.abandoned_calls,
    r.date_end - r.date_start + 1 - count(d.call_date) AS days_missing,
    ifnull(sum(d.calls_offered), 0)::BIGINT AS daily_offered,
    ifnull(sum(d.abandoned_calls), 0)::BIGINT AS daily_abandoned,
    bool_or(d.calls_offered IS NULL OR d.abandoned_calls IS NULL) AS has_holes
  FROM raw_queue_stats r
  LEFT JOIN filter_single_day_stats d
    ON d.queue_id = r.queue_id AND d.call_date BETWEEN r.date_start AND r.date_end
  WHERE r.date_start < r.date_end
  GROUP BY r.queue_id, r.date_start, r.date_end, r.calls_offered, r.abandoned_calls
)
SELECT * EXCLUDE (has_holes), CASE
  WHEN days_missing > 0 OR has_holes OR calls_offered IS NULL OR abandoned_calls IS NULL
    THEN 'incomplete'
  WHEN daily_offered = calls_offered AND daily_abandoned = abandoned_calls THEN 'agree'
  ELSE 'differ' END AS status
FROM sums
