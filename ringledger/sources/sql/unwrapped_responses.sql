-- Each response of every feed once. content is its array of records, or for statistics its
-- report, and is null if the response failed.
WITH deliveries AS (
  SELECT 'cdrs' AS feed, * FROM cdr_pages
  UNION ALL BY NAME SELECT 'stats' AS feed, * FROM stats_responses
  UNION ALL BY NAME SELECT 'splits' AS feed, * FROM split_responses
  UNION ALL BY NAME SELECT 'queues' AS feed, * FROM queue_lists
), parsed AS (
  SELECT * EXCLUDE (body), try_cast(body AS JSON) AS root, count(*) AS n_deliveries
  FROM deliveries GROUP BY ALL
), opened AS (
  SELECT *, CASE
    WHEN json_type(root) = 'ARRAY' THEN CASE feed
      WHEN 'cdrs' THEN NULL
      WHEN 'stats' THEN coalesce(root -> '$[0]', '{}'::JSON)
      ELSE root END
    WHEN json_type(root) = 'OBJECT' THEN CASE feed
      WHEN 'cdrs' THEN coalesce(root -> 'result', root -> 'data', root -> 'results', '[]'::JSON)
      WHEN 'stats' THEN coalesce(root -> 'data', root)
      ELSE coalesce(root -> 'data', root -> 'results', '[]'::JSON) END
    END AS found
  FROM parsed
)
SELECT
  * EXCLUDE (found),
  if(json_type(found) = if(feed = 'stats', 'OBJECT', 'ARRAY'), found, NULL) AS content
FROM opened
