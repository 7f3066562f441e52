SELECT
  c.to_id,
  t.to_id AS tracked_as,
  centre_id,
  count(*) AS n_calls,
  count(*) FILTER (answer_time IS NULL AND duration = 0) AS n_abandoned,
  min(start_time)::DATE AS first_date,
  max(start_time)::DATE AS last_date
FROM raw_cdrs c JOIN tracked_numbers t ON t.to_id = regexp_replace(c.to_id, '[^0-9]', '', 'g')
WHERE c.to_id NOT IN (SELECT to_id FROM tracked_numbers)
GROUP BY ALL
