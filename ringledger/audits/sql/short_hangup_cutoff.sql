-- uses: centre_calls, centre_stats
WITH reported AS (
  SELECT centre_id, call_date, sum(abandoned_calls) AS n
  FROM centre_stats
  WHERE abandoned_calls IS NOT NULL
  GROUP BY centre_id, call_date
), hangups AS (
  SELECT * FROM centre_calls SEMI JOIN reported USING (centre_id, call_date)
  WHERE is_abandoned AND in_hours
), cutoffs AS (
  SELECT DISTINCT date_diff('microsecond', start_time, end_time) // 1_000_000 AS cutoff_seconds
  FROM hangups
  WHERE end_time >= start_time
), compared AS (
  SELECT cutoff_seconds, abs(n - count(cdr_id)) AS error
  FROM (SELECT * FROM reported, cutoffs) r
  LEFT JOIN hangups c
    ON c.centre_id = r.centre_id AND c.call_date = r.call_date
    AND (end_time < start_time + to_seconds(cutoff_seconds)) IS NOT TRUE
  GROUP BY r.centre_id, r.call_date, cutoff_seconds, n
)
SELECT
  cutoff_seconds,
  count(*) AS n_centre_days,
  count(*) FILTER (error = 0) AS n_agreeing,
  sum(error)::BIGINT AS total_error,
  sum(error) = min(sum(error)) OVER () AS is_best
FROM compared
GROUP BY cutoff_seconds
