-- uses: unwrapped_responses
SELECT
  feed,
  if(feed = 'queues', fetched_at::DATE, target_date) AS load_date,
  sum(n_deliveries)::BIGINT AS n_deliveries,
  count(*) AS n_responses,
  count(*) - count(content) AS n_failed,
  ifnull(sum(if(feed = 'stats', 1, json_array_length(content))) FILTER (content IS NOT NULL), 0)
    ::BIGINT AS n_records
FROM unwrapped_responses
GROUP BY ALL
