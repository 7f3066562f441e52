-- uses: filter_tracked_numbers
SELECT
  * EXCLUDE (ingested_at, ingestion_batch),
  (answer_time IS NULL AND duration = 0) IS TRUE AS is_abandoned,
  hour(start_time) AS call_hour,
  start_time::DATE AS call_date,
  isodow(start_time) % 7 AS day_of_week,
  strftime(start_time, '%A') AS day_name
FROM filter_tracked_numbers
