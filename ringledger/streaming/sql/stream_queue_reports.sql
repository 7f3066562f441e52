-- uses: replace_queue_stats, upsert_queue_splits
WITH stats AS (
  SELECT
    queue_id,
    date_start AS report_date,
    count(*) AS n,
    any_value(calls_offered) FILTER (date_end = date_start) AS calls_offered,
    any_value(abandoned_calls) FILTER (date_end = date_start) AS abandoned_calls,
    any_value(average_talk_time) FILTER (date_end = date_start) AS average_talk_time
  FROM replace_queue_stats
  GROUP BY ALL
), splits AS (
  SELECT queue_id, interval_ts::DATE AS report_date, count(*) AS n, sum(volume) AS volume
  FROM upsert_queue_splits
  WHERE period_type = 'day'
  GROUP BY ALL
)
SELECT
  queue_id,
  report_date,
  ifnull(stats.n, 0) AS n_stats_rows,
  ifnull(splits.n, 0) AS n_day_splits,
  calls_offered,
  abandoned_calls,
  average_talk_time,
  volume::BIGINT AS day_volume
FROM stats FULL JOIN splits USING (queue_id, report_date)
