SELECT
  queue_id,
  description,
  CASE
    WHEN regexp_matches(lower(description), 'overflow|ai') THEN 'ai'
    WHEN regexp_matches(lower(description), 'french|francais') THEN 'french'
    WHEN regexp_matches(lower(description), 'english') THEN 'english'
    ELSE 'unknown' END AS inferred_label
FROM queue_config
