-- uses: centre_verdicts
WITH counted AS (
  SELECT
    *,
    count(*) FILTER (drift_status = 'clean') OVER (PARTITION BY centre_id ORDER BY call_date)
      AS clean_before
  FROM centre_verdicts
)
SELECT
  centre_id,
  min(call_date) AS first_date,
  max(call_date) AS last_date,
  count(*) AS n_days,
  count(*) FILTER (incoming = 0) AS n_no_data,
  count(*) FILTER (blocks_trust) AS n_blocking,
  count(*) FILTER (drift_status = 'review_required') AS n_review,
  max(drift_pct) AS worst_drift_pct,
  max(call_date) = (SELECT max(call_date) FROM centre_verdicts) AS still_open
FROM counted
WHERE drift_status <> 'clean'
GROUP BY centre_id, clean_before
