-- uses: centre_stats
WITH reports AS (
  SELECT
    *,
    if(calls_handled > 0 AND average_talk_time IS NOT NULL, calls_handled, 0)::BIGINT AS weight,
    row_number() OVER (
      PARTITION BY centre_id, queue_label, call_date ORDER BY average_talk_time DESC NULLS LAST
    ) = 1 AS is_longest
  FROM centre_stats
  WHERE queue_label IN ('english', 'french', 'ai')
)
SELECT
  centre_id,
  date_trunc('month', call_date)::DATE AS month,
  queue_label,
  sum(weight)::BIGINT AS handled,
  sum(weight * average_talk_time) / nullif(sum(weight), 0) / 60 AS weighted_min,
  avg(average_talk_time) FILTER (is_longest) / 60 AS kpi8_mean_min
FROM reports
GROUP BY ALL
