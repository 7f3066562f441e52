SELECT
  ingestion_batch,
  count(*) AS n_rows,
  count(*) FILTER (ifnull(to_id, '') = '') AS no_number,
  count(*) - count(start_time) AS no_start,
  count(*) - count(end_time) AS no_end,
  count(*) - count(duration) AS no_duration,
  count(*) FILTER (duration < 0) AS negative_duration,
  count(*) FILTER (answer_time < start_time OR end_time < start_time OR end_time < answer_time)
    AS out_of_order,
  count(*) FILTER (abs(date_diff('microsecond', answer_time, end_time) / 1e6 - duration) > 1)
    AS duration_mismatch,
  count(answer_time) FILTER (user_extension IS NULL) AS answered_no_agent
FROM raw_cdrs
GROUP BY ALL
