-- uses: centre_calls, centre_splits
WITH stacked AS (
  SELECT *, unnest(['week', 'month']) AS grain
  FROM (
    FROM centre_calls
    UNION ALL BY NAME FROM centre_splits WHERE queue_label IN ('english', 'french', 'ai'))
)
SELECT
  grain,
  date_trunc(grain, call_date)::DATE AS period_start,
  centre_id,
  count(cdr_id) AS incoming,
  count(*) FILTER (is_abandoned) AS abandoned,
  ifnull(sum(volume) FILTER (queue_label = 'english'), 0)::BIGINT AS english,
  ifnull(sum(volume) FILTER (queue_label = 'french'), 0)::BIGINT AS french,
  ifnull(sum(volume) FILTER (queue_label = 'ai'), 0)::BIGINT AS ai,
  abandoned * 100 / nullif(incoming, 0) AS pct_dropped,
  abs(incoming - english - french - ai) * 100 / nullif(incoming, 0) AS drift_pct
FROM stacked
GROUP BY grain, period_start, ROLLUP (centre_id)
