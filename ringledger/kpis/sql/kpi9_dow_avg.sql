-- uses: filter_day_splits
SELECT
  make_date(year(call_date), month(call_date), 1) AS month,
  strftime(call_date, '%A') AS weekday_name,
  isodow(call_date) % 7 AS weekday_num,
  round(sum(volume) / count(DISTINCT call_date) * 10) / 10 AS avg_calls
FROM filter_day_splits
GROUP BY ALL
