-- uses: judged_days
SELECT call_date, queue_sum_exceeds FROM judged_days
