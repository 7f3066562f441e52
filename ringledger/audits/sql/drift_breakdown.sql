-- uses: centre_calls, centre_splits
WITH sums AS (
  SELECT
    centre_id,
    call_date,
    count(cdr_id) AS incoming,
    ifnull(sum(volume) FILTER (queue_label IN ('english', 'french', 'ai')), 0)::BIGINT AS offered,
    incoming - offered AS gap,
    count(*) FILTER (NOT in_hours) AS after_hours,
    gap - after_hours AS unexplained,
    abs(unexplained) * 100 / nullif(incoming - after_hours, 0) AS business_drift_pct,
    count(DISTINCT queue_id) FILTER (volume IS NOT NULL) AS n_reports
  FROM (FROM centre_calls UNION ALL BY NAME FROM centre_splits)
  GROUP BY centre_id, call_date
)
SELECT
  * EXCLUDE (n_reports),
  (SELECT count(*) FROM tracked_queues q WHERE q.centre_id = sums.centre_id) - n_reports
    AS missing_reports
FROM sums
WHERE incoming > 0
