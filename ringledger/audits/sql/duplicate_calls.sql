SELECT
  cdr_id,
  min(cdr_id) OVER copies AS kept_cdr_id,
  to_id,
  start_time,
  count(*) OVER copies AS n_copies,
  outcome IS NOT DISTINCT FROM arg_min(outcome, cdr_id) OVER copies AS identical
FROM (SELECT *, (answer_time, end_time, duration, user_extension) AS outcome FROM raw_cdrs)
WHERE to_id IS NOT NULL AND start_time IS NOT NULL
WINDOW copies AS (PARTITION BY to_id, start_time, caller_name)
QUALIFY cdr_id <> kept_cdr_id
