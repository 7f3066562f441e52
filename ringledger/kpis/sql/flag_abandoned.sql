SELECT cdr_id, answer_time, duration, (answer_time IS NULL AND duration = 0) IS TRUE AS is_abandoned
FROM raw_cdrs
