-- Tracked calls that have a start, with their centre.
SELECT
  raw_cdrs.*,
  centre_id,
  start_time::DATE AS call_date,
  (answer_time IS NULL AND duration = 0) IS TRUE AS is_abandoned,
  (caller_name NOT IN ('', 'Anonymous')) IS TRUE AS is_known,
  start_time::TIME >= TIME '08:00' AND start_time::TIME < TIME '17:00' AS in_hours
FROM raw_cdrs JOIN tracked_numbers USING (to_id)
WHERE start_time IS NOT NULL
