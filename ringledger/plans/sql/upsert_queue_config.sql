-- uses: normalize_queues
SELECT * EXCLUDE (discovered_at, response_id, pos)
FROM (FROM queue_config UNION ALL BY NAME FROM normalize_queues)
QUALIFY row_number() OVER (PARTITION BY queue_id ORDER BY response_id DESC NULLS LAST, pos DESC) = 1
