-- uses: centre_calls
WITH legs AS (
  SELECT
    *,
    if(end_time >= start_time, end_time, start_time) AS ends,
    if(is_known, NULL, cdr_id) AS alone
  FROM centre_calls
), marked AS (
  SELECT *, start_time > INTERVAL 5 SECOND + max(ends) OVER (
    PARTITION BY centre_id, caller_name, alone ORDER BY start_time, cdr_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
  FROM legs
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (
    PARTITION BY centre_id, caller_name, alone ORDER BY start_time, cdr_id) AS call_no
  FROM marked
)
SELECT
  first(cdr_id ORDER BY start_time, cdr_id) AS first_cdr_id,
  centre_id,
  min(start_time) AS start_time,
  max(ends) AS end_time,
  count(*) AS n_legs,
  count(answer_time) > 0 AS answered,
  ifnull(sum(duration) FILTER (answer_time IS NOT NULL), 0)::BIGINT AS talk_seconds,
  bool_and(is_abandoned) AS is_abandoned
FROM numbered
GROUP BY centre_id, caller_name, alone, call_no
