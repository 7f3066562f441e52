-- The invariants and the verdict of each row of the daily report.
-- uses: kpi_daily
SELECT
  call_date,
  queue_offered_total > kpi1_total_incoming AS queue_sum_exceeds,
  kpi2_dropped_cdr > kpi1_total_incoming AS dropped_exceeds,
  NOT (queue_sum_exceeds OR dropped_exceeds) AS invariant_pass,
  reconciliation_drift_pct AS drift_pct,
  CASE WHEN NOT invariant_pass THEN 'failed' WHEN drift_pct > 2 THEN 'review_required' ELSE 'clean'
    END AS drift_status,
  nullif(concat_ws('; ',
    if(queue_sum_exceeds, format('queue_sum({}+{}+{}={}) > total_incoming({})',
      kpi3_english, kpi4_french, kpi5_ai, queue_offered_total, kpi1_total_incoming), NULL),
    if(dropped_exceeds, format('dropped({}) > total_incoming({})',
      kpi2_dropped_cdr, kpi1_total_incoming), NULL)), '') AS evidence
FROM kpi_daily
