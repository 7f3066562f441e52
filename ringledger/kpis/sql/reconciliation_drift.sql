-- uses: kpi_daily
SELECT call_date, kpi1_total_incoming, queue_offered_total, reconciliation_drift_pct FROM kpi_daily
