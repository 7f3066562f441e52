-- uses: filter_day_splits
SELECT call_date, sum(volume)::BIGINT AS volume FROM filter_day_splits GROUP BY ALL
