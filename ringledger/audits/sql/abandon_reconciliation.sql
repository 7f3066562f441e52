-- uses: centre_calls, centre_stats
SELECT
  centre_id,
  call_date,
  count(*) FILTER (is_abandoned) AS cdr_abandoned,
  count(*) FILTER (is_abandoned AND in_hours) AS cdr_abandoned_in_hours,
  count(cdr_id) FILTER (answer_time IS NULL AND duration IS DISTINCT FROM 0) AS other_unanswered,
  sum(abandoned_calls)::BIGINT AS queue_abandoned,
  cdr_abandoned_in_hours - queue_abandoned AS gap
FROM (FROM centre_calls UNION ALL BY NAME FROM centre_stats)
GROUP BY centre_id, call_date
