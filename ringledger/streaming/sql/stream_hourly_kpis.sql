-- uses: centre_calls
SELECT
  centre_id,
  date_trunc('hour', start_time) AS hour_start,
  count(*) AS incoming,
  count(*) FILTER (is_abandoned) AS abandoned,
  count(answer_time) AS answered,
  round(abandoned * 100 / incoming * 100) / 100 AS pct_dropped,
  round(sum(talk) / count(talk) / 60 * 100) / 100 AS avg_duration_min
FROM (SELECT *, if(answer_time IS NULL, NULL, duration) AS talk FROM centre_calls)
GROUP BY centre_id, hour_start
