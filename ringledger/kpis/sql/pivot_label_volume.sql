-- uses: filter_day_splits
SELECT
  call_date,
  ifnull(sum(volume) FILTER (queue_label = 'english'), 0)::BIGINT AS kpi3_english,
  ifnull(sum(volume) FILTER (queue_label = 'french'), 0)::BIGINT AS kpi4_french,
  ifnull(sum(volume) FILTER (queue_label = 'ai'), 0)::BIGINT AS kpi5_ai
FROM filter_day_splits
GROUP BY ALL
