-- Each call adds the part of its interval that lies beyond all earlier ones.
WITH legs AS (
  SELECT *, answer_time::DATE AS work_date, max(end_time) OVER (
    PARTITION BY user_extension, work_date ORDER BY answer_time, cdr_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
  FROM raw_cdrs
  WHERE answer_time IS NOT NULL AND user_extension IS NOT NULL
)
SELECT
  user_extension,
  work_date,
  count(*) AS n_calls,
  ifnull(sum(duration) FILTER (duration > 0), 0)::BIGINT AS talk_seconds,
  min(answer_time) AS first_answer,
  max(answer_time) AS last_answer,
  sum(greatest(date_diff('microsecond', greatest(answer_time, busy_until), end_time), 0)) / 1e6
    AS busy_seconds
FROM legs
GROUP BY ALL
