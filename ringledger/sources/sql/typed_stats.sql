-- The statistics responses that hold a report whose six measures all convert.
-- uses: unwrapped_responses
WITH given AS (
  SELECT response_id, queue_id, target_date, content, unnest([
    'calls_offered', 'calls_handled', 'abandoned_calls',
    'abandoned_rate', 'average_talk_time', 'average_handle_time']) AS measure
  FROM unwrapped_responses
  WHERE feed = 'stats' AND content IS NOT NULL
), converted AS (
  SELECT
    *,
    if(json_exists(content, measure), content ->> measure, '0') AS spelled,
    try_cast(spelled AS DOUBLE) AS exact,
    if(measure = 'abandoned_rate', exact, try_cast(round_even(exact, 0) AS INT)) AS amount
  FROM given
)
SELECT response_id, queue_id, target_date, map_from_entries(list((measure, amount))) AS measures
FROM converted
GROUP BY ALL
HAVING count(amount) = count(spelled)
