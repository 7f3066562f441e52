-- uses: centre_calls
WITH marked AS (
  SELECT *, start_time >= INTERVAL 30 MINUTE + lag(start_time) OVER (
    PARTITION BY centre_id, caller_name ORDER BY start_time) AS opens
  FROM centre_calls
  WHERE is_known
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (
    PARTITION BY centre_id, caller_name ORDER BY start_time) AS session_no
  FROM marked
)
SELECT
  centre_id,
  caller_name,
  min(start_time) AS first_start,
  max(start_time) AS last_start,
  count(*) AS n_calls,
  count(answer_time) AS n_answered,
  count(*) FILTER (is_abandoned) AS n_abandoned
FROM numbered
GROUP BY centre_id, caller_name, session_no
HAVING n_calls >= 2
