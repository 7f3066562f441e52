-- The latest response for each page, and what it means for its chain.
-- uses: unwrapped_responses
SELECT
  account_id,
  target_date,
  page_no,
  response_id,
  CASE
    WHEN content IS NULL THEN 'bad_page'
    WHEN (root -> 'more')::VARCHAR = 'true' THEN 'continues'
    ELSE 'complete' END AS status,
  json_array_length(content)::BIGINT AS n_records
FROM unwrapped_responses
WHERE feed = 'cdrs'
QUALIFY response_id = max(response_id) OVER (PARTITION BY account_id, target_date, page_no)
