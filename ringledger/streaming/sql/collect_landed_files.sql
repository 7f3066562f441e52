SELECT DISTINCT feed, response_id, account_id, queue_id, target_date, page_no, fetched_at, body
FROM (
  SELECT 'cdrs' AS feed, * FROM cdr_pages
  UNION ALL BY NAME SELECT 'stats' AS feed, * FROM stats_responses
  UNION ALL BY NAME SELECT 'splits' AS feed, * FROM split_responses
  UNION ALL BY NAME SELECT 'queues' AS feed, * FROM queue_lists)
