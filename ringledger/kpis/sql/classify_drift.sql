-- uses: judged_days
SELECT call_date, invariant_pass, drift_pct, drift_status FROM judged_days
