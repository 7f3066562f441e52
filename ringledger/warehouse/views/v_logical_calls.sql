-- Calls to a tracked number. call_date is the partition column, so a date filter prunes files.
SELECT
  * EXCEPT (ingested_at, ingestion_batch, day),
  isnull(answer_time) AND duration <=> 0 AS is_abandoned,
  bigint(hour(start_time)) AS call_hour,
  day AS call_date,
  bigint(dayofweek(day) - 1) AS day_of_week,
  elt(dayofweek(day), 'Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday')
    AS day_name
FROM {database}._raw_cdrs AS calls
SEMI JOIN {database}.tracked_numbers AS tracked ON tracked.to_id = calls.to_id
