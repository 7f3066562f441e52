-- uses: centre_calls, centre_splits
SELECT
  centre_id,
  call_date,
  count(cdr_id) AS incoming,
  ifnull(sum(volume), 0)::BIGINT AS offered,
  round(abs(incoming - offered) * 100 / nullif(incoming, 0) * 100) / 100 AS drift_pct,
  CASE
    WHEN incoming = 0 OR offered > incoming THEN 'failed'
    WHEN drift_pct > 2 THEN 'review_required'
    ELSE 'clean' END AS drift_status,
  incoming > 0 AND offered > incoming AS blocks_trust
FROM (
  FROM centre_calls
  UNION ALL BY NAME FROM centre_splits WHERE queue_label IN ('english', 'french', 'ai'))
GROUP BY centre_id, call_date
