-- uses: filter_answered
SELECT
  call_date,
  call_hour,
  count(cdr_id) AS call_count,
  round(sum(duration) / count(duration) / 60 * 100) / 100 AS avg_duration_min
FROM filter_answered
GROUP BY ALL
