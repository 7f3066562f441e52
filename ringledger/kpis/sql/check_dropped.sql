-- uses: judged_days
SELECT call_date, dropped_exceeds FROM judged_days
