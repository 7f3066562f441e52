-- uses: filter_day_splits
SELECT call_date, queue_label, sum(volume)::BIGINT AS calls_offered
FROM filter_day_splits
GROUP BY ALL
