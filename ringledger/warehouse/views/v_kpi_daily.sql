-- KPIs 1 to 8 and the drift. The three feeds are stacked and reduced in one aggregation.
-- Two decimals mean: scale by 100 in double arithmetic, round to a whole number, scale back.
WITH readings (call_date, measure, label, amount) AS (
  SELECT call_date, 'call', NULL, int(is_abandoned) FROM {database}.v_logical_calls
  UNION ALL
  SELECT day, 'offered', queue_label, volume
  FROM {database}._raw_queue_splits WHERE period_type = 'day'
  UNION ALL
  SELECT day, stack(2, 'lost', queue_label, abandoned_calls, 'talk', queue_label, average_talk_time)
  FROM {database}._raw_queue_stats WHERE date_end = date_start
),
days AS (
  SELECT
    call_date,
    count_if(measure = 'call') AS calls,
    count_if(measure = 'call' AND amount = 1) AS dropped,
    nvl(sum(amount) FILTER (WHERE measure = 'lost'), 0) AS lost,
    nvl(sum(amount) FILTER (WHERE measure = 'offered' AND label = 'english'), 0) AS english,
    nvl(sum(amount) FILTER (WHERE measure = 'offered' AND label = 'french'), 0) AS french,
    nvl(sum(amount) FILTER (WHERE measure = 'offered' AND label = 'ai'), 0) AS ai,
    nvl(max(amount) FILTER (WHERE measure = 'talk' AND label = 'english'), 0) AS english_talk,
    nvl(max(amount) FILTER (WHERE measure = 'talk' AND label = 'french'), 0) AS french_talk,
    nvl(max(amount) FILTER (WHERE measure = 'talk' AND label = 'ai'), 0) AS ai_talk
  FROM readings
  GROUP BY call_date
)
SELECT
  call_date,
  calls AS kpi1_total_incoming,
  dropped AS kpi2_dropped_cdr,
  lost AS kpi2_dropped_queue,
  english AS kpi3_english,
  french AS kpi4_french,
  ai AS kpi5_ai,
  round(dropped * 100d / calls * 100) / 100 AS kpi6_pct_dropped,
  round(english * 100d / calls * 100) / 100 AS kpi7_pct_english,
  round(french * 100d / calls * 100) / 100 AS kpi7_pct_french,
  round(ai * 100d / calls * 100) / 100 AS kpi7_pct_ai,
  round(english_talk / 60d * 100) / 100 AS kpi8_avg_min_english,
  round(french_talk / 60d * 100) / 100 AS kpi8_avg_min_french,
  round(ai_talk / 60d * 100) / 100 AS kpi8_avg_min_ai,
  english + french + ai AS queue_offered_total,
  round(abs(calls - english - french - ai) * 100d / calls * 100) / 100 AS reconciliation_drift_pct
FROM days
WHERE calls > 0
ORDER BY call_date NULLS LAST
