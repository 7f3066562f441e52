WITH checked AS (
  SELECT queue_id, date_start, date_end, unnest([
    if(list_count(measures) < 6, 'null_measure', NULL),
    if(list_min(measures) < 0, 'negative_measure', NULL),
    if(date_end < date_start, 'reversed_range', NULL),
    if(calls_handled::BIGINT + abandoned_calls > calls_offered, 'outcomes_exceed_offered', NULL),
    if(average_talk_time > average_handle_time, 'talk_exceeds_handle', NULL),
    if(calls_offered > 0 AND NOT abs(abandoned_rate - abandoned_calls / calls_offered) <= 0.001,
      'rate_mismatch', NULL)]) AS rule
  FROM (SELECT *, [*COLUMNS('calls|rate|average')] AS measures FROM raw_queue_stats)
)
SELECT * FROM checked WHERE rule IS NOT NULL
