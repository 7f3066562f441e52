-- uses: filter_single_day_stats
SELECT
  call_date,
  max(average_talk_time) FILTER (queue_label = 'english') AS kpi8_talk_english_sec,
  max(average_talk_time) FILTER (queue_label = 'french') AS kpi8_talk_french_sec,
  max(average_talk_time) FILTER (queue_label = 'ai') AS kpi8_talk_ai_sec
FROM filter_single_day_stats
GROUP BY ALL
