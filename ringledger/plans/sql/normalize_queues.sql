-- uses: listed_records
WITH given AS (
  SELECT
    coalesce(record -> 'id', record -> 'queue_id') ->> '$' AS queue_id,
    coalesce(record -> 'description', record -> 'name', '""'::JSON) ->> '$' AS description,
    response_id,
    pos
  FROM listed_records
  WHERE feed = 'queues' AND json_type(record) = 'OBJECT'
)
SELECT
  queue_id,
  CASE
    WHEN regexp_matches(lower(description), 'overflow|ai') THEN 'ai'
    WHEN regexp_matches(lower(description), 'french|francais') THEN 'french'
    WHEN regexp_matches(lower(description), 'english') THEN 'english'
    ELSE 'unknown' END AS queue_label,
  description,
  response_id,
  pos
FROM given
WHERE queue_id IS NOT NULL
