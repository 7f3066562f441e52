-- uses: centre_calls
WITH calls AS (
  SELECT
    *,
    isodow(call_date) % 7 AS weekday_num,
    count(DISTINCT call_date) OVER (PARTITION BY centre_id, weekday_num) AS n_dates,
    count(*) OVER (PARTITION BY centre_id) AS of_centre
  FROM centre_calls
)
SELECT
  centre_id,
  weekday_num,
  hour(start_time) AS call_hour,
  count(*) AS n_calls,
  count(*) / any_value(n_dates) AS avg_calls,
  count(*) FILTER (is_abandoned) * 100 / count(*) AS pct_dropped,
  count(*) * 100 / any_value(of_centre) AS pct_of_centre
FROM calls
GROUP BY ALL
