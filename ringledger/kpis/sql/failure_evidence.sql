-- uses: judged_days
SELECT call_date, evidence FROM judged_days
