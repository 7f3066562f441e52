-- uses: normalize_queues
WITH listings AS (
  SELECT DISTINCT ON (queue_id, seen) queue_id, fetched_at::DATE AS seen, description, queue_label
  FROM normalize_queues JOIN queue_lists USING (response_id)
  ORDER BY response_id DESC, pos DESC
), marked AS (
  SELECT *, row_number() OVER queue = 1 OR description IS DISTINCT FROM lag(description) OVER queue
    AS is_new
  FROM listings
  WINDOW queue AS (PARTITION BY queue_id ORDER BY seen)
), numbered AS (
  SELECT *, count(*) FILTER (is_new) OVER queue AS version, lead(seen) OVER queue AS next_seen
  FROM marked
  WINDOW queue AS (PARTITION BY queue_id ORDER BY seen)
)
SELECT
  queue_id, version, description, queue_label, min(seen) AS first_seen, max(seen) AS last_seen,
  last(next_seen ORDER BY seen) AS replaced_on
FROM numbered
GROUP BY ALL
