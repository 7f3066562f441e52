-- uses: validate_days
WITH days AS (
  SELECT
    fresh.*,
    fresh.tech_signoff_at IS NOT NULL AND fresh.ops_signoff_at IS NOT NULL AS is_signed,
    fresh.drift_status IS DISTINCT FROM given.drift_status AS has_changed
  FROM validate_days fresh LEFT JOIN validation_days given USING (call_date)
)
SELECT
  date_trunc('week', call_date)::DATE AS week_start,
  count(*) AS n_days,
  count(*) FILTER (drift_status = 'clean') AS n_clean,
  count(*) FILTER (drift_status = 'review_required') AS n_review,
  count(*) FILTER (drift_status = 'failed') AS n_failed,
  count(*) FILTER (is_signed) AS n_signed,
  count(*) FILTER (NOT is_signed AND drift_status IS DISTINCT FROM 'clean') AS n_waiting,
  count(*) FILTER (is_signed AND has_changed) AS n_outdated,
  max(drift_pct) AS worst_drift_pct
FROM days
GROUP BY ALL
