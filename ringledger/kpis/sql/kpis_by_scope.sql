-- The daily KPIs of each centre and, with a null centre, of everything stored.
-- uses: logical_calls, filter_day_splits, filter_single_day_stats
-- uses: centre_calls, centre_splits, centre_stats
WITH stacked AS (
  FROM logical_calls UNION ALL BY NAME FROM centre_calls
  UNION ALL BY NAME FROM filter_day_splits UNION ALL BY NAME FROM centre_splits
  UNION ALL BY NAME FROM filter_single_day_stats UNION ALL BY NAME FROM centre_stats
), sums AS (
  SELECT
    centre_id,
    call_date,
    count(cdr_id) AS n,
    count(*) FILTER (is_abandoned) AS dropped,
    ifnull(sum(abandoned_calls), 0)::BIGINT AS lost,
    ifnull(sum(volume) FILTER (queue_label = 'english'), 0)::BIGINT AS en,
    ifnull(sum(volume) FILTER (queue_label = 'french'), 0)::BIGINT AS fr,
    ifnull(sum(volume) FILTER (queue_label = 'ai'), 0)::BIGINT AS ai,
    ifnull(max(average_talk_time) FILTER (queue_label = 'english'), 0) AS en_talk,
    ifnull(max(average_talk_time) FILTER (queue_label = 'french'), 0) AS fr_talk,
    ifnull(max(average_talk_time) FILTER (queue_label = 'ai'), 0) AS ai_talk
  FROM stacked
  GROUP BY ALL
)
SELECT
  centre_id,
  call_date,
  n AS kpi1_total_incoming,
  dropped AS kpi2_dropped_cdr,
  lost AS kpi2_dropped_queue,
  en AS kpi3_english,
  fr AS kpi4_french,
  ai AS kpi5_ai,
  round(dropped * 100 / n * 100) / 100 AS kpi6_pct_dropped,
  round(en * 100 / n * 100) / 100 AS kpi7_pct_english,
  round(fr * 100 / n * 100) / 100 AS kpi7_pct_french,
  round(ai * 100 / n * 100) / 100 AS kpi7_pct_ai,
  round(en_talk / 60 * 100) / 100 AS kpi8_avg_min_english,
  round(fr_talk / 60 * 100) / 100 AS kpi8_avg_min_french,
  round(ai_talk / 60 * 100) / 100 AS kpi8_avg_min_ai,
  en + fr + ai AS queue_offered_total,
  round(abs(n - en - fr - ai) * 100 / n * 100) / 100 AS reconciliation_drift_pct
FROM sums
WHERE n > 0
