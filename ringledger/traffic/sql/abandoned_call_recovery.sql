-- uses: centre_calls
SELECT
  lost.cdr_id,
  lost.centre_id,
  lost.start_time,
  later.cdr_id AS recovered_cdr_id,
  date_diff('microsecond', lost.start_time, later.start_time) / 1e6 AS delay_seconds
FROM centre_calls lost
LEFT JOIN centre_calls later
  ON later.centre_id = lost.centre_id AND later.caller_name = lost.caller_name
  AND later.answer_time IS NOT NULL
  AND later.start_time > lost.start_time AND later.start_time <= lost.start_time + INTERVAL 24 HOUR
WHERE lost.is_abandoned AND lost.is_known
QUALIFY row_number() OVER (PARTITION BY lost.cdr_id ORDER BY later.start_time, later.cdr_id) = 1
