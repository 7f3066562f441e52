-- uses: filter_single_day_stats
SELECT call_date, sum(abandoned_calls)::BIGINT AS kpi2_dropped_queue
FROM filter_single_day_stats
GROUP BY ALL
