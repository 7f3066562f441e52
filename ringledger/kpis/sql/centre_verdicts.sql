-- uses: centre_calls, stream_reconciliation
WITH expected AS (
  SELECT centre_id, unnest((
    SELECT generate_series(min(call_date), max(call_date), INTERVAL 1 DAY) FROM centre_calls
  ))::DATE AS call_date
  FROM (SELECT DISTINCT centre_id FROM tracked_numbers)
)
SELECT
  centre_id,
  call_date,
  ifnull(incoming, 0) AS incoming,
  ifnull(offered, 0) AS offered,
  drift_pct,
  ifnull(drift_status, 'failed') AS drift_status,
  ifnull(blocks_trust, false) AS blocks_trust
FROM expected LEFT JOIN stream_reconciliation USING (centre_id, call_date)
