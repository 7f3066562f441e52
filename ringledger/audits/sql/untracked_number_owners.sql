WITH legs AS (
  FROM raw_cdrs WHERE answer_time IS NOT NULL AND to_id <> ''
), homes AS (
  SELECT DISTINCT ON (user_extension) user_extension, centre_id
  FROM legs JOIN tracked_numbers USING (to_id)
  GROUP BY user_extension, centre_id
  ORDER BY count(*) DESC, centre_id
), shares AS (
  SELECT to_id, centre_id, count(*) AS n, count(DISTINCT user_extension) AS n_agents
  FROM legs JOIN homes USING (user_extension)
  WHERE to_id NOT IN (SELECT to_id FROM tracked_numbers)
  GROUP BY ALL
)
SELECT
  to_id,
  first(centre_id ORDER BY n DESC, centre_id) AS centre_id,
  sum(n)::BIGINT AS n_answered,
  sum(n_agents)::BIGINT AS n_agents,
  max(n) * 100 / sum(n) AS pct_by_centre
FROM shares
GROUP BY to_id
