-- KPI 9: offered calls per weekday of each month, averaged over the dates that reported.
SELECT
  trunc(day, 'month') AS month,
  elt(dayofweek(day), 'Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday')
    AS weekday_name,
  bigint(dayofweek(day) - 1) AS weekday_num,
  round(sum(volume) / count(DISTINCT day) * 10) / 10 AS avg_calls
FROM {database}._raw_queue_splits
WHERE period_type = 'day'
GROUP BY ALL
ORDER BY month, weekday_num
