-- uses: typed_stats
SELECT
  queue_id,
  queue_label,
  target_date AS date_start,
  target_date AS date_end,
  measures['calls_offered']::INT AS calls_offered,
  measures['calls_handled']::INT AS calls_handled,
  measures['abandoned_calls']::INT AS abandoned_calls,
  measures['abandoned_rate'] AS abandoned_rate,
  measures['average_talk_time']::INT AS average_talk_time,
  measures['average_handle_time']::INT AS average_handle_time,
  response_id
FROM typed_stats JOIN tracked_queues USING (queue_id)
