-- uses: centre_calls
WITH waits AS (
  SELECT
    *,
    if(answer_time >= start_time, date_diff('microsecond', start_time, answer_time), NULL) AS wait
  FROM centre_calls
)
SELECT
  centre_id,
  call_date,
  count(*) AS incoming,
  count(wait) AS n_waits,
  count(*) FILTER (wait <= 20e6) AS n_within_20s,
  n_within_20s * 100 / incoming AS service_level_pct,
  sum(wait) / n_waits / 1e6 AS avg_wait,
  list(wait ORDER BY wait NULLS LAST)[(n_waits + 1) // 2] / 1e6 AS median_wait,
  list(wait ORDER BY wait NULLS LAST)[(n_waits * 9 + 9) // 10] / 1e6 AS p90_wait
FROM waits
GROUP BY centre_id, call_date
