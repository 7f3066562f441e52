-- uses: days_without_kpis
SELECT call_date, false AS invariant_pass, 'failed' AS drift_status, 'fail' AS final_decision
FROM days_without_kpis
