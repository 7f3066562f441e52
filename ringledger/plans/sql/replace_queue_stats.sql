-- uses: normalize_queue_stats
SELECT * EXCLUDE (ingested_at)
FROM raw_queue_stats ANTI JOIN normalize_queue_stats USING (queue_id, date_start)
UNION ALL BY NAME
SELECT * EXCLUDE (response_id)
FROM normalize_queue_stats
QUALIFY response_id = max(response_id) OVER (PARTITION BY queue_id, date_start)
