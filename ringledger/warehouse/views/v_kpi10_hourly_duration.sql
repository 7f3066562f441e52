-- KPI 10. Each number's hours are totalled first, so only those totals meet the tracked numbers.
-- A call of unknown length counts as a call but stays out of the mean.
WITH number_hours AS (
  SELECT
    to_id,
    day,
    hour(start_time) AS hour,
    count(answer_time) AS answered,
    count(answer_time, duration) AS timed,
    sum(nvl2(answer_time, duration, 0)) AS talk_seconds
  FROM {database}._raw_cdrs
  GROUP BY ALL
)
SELECT
  day AS call_date,
  bigint(hour) AS call_hour,
  sum(answered) AS call_count,
  round(try_divide(sum(talk_seconds), sum(timed)) / 60d * 100) / 100 AS avg_duration_min
FROM number_hours
SEMI JOIN {database}.tracked_numbers AS tracked ON tracked.to_id = number_hours.to_id
GROUP BY day, hour
HAVING call_count > 0
ORDER BY call_date NULLS LAST, call_hour NULLS LAST
