-- uses: replace_cdr_day
SELECT
  coalesce(o.cdr_id, n.cdr_id) AS cdr_id,
  CASE WHEN o.cdr_id IS NULL THEN 'added' WHEN n.cdr_id IS NULL THEN 'removed' ELSE 'changed'
    END AS change,
  CASE WHEN change = 'changed' THEN concat_ws(',',
    if(o.to_id IS DISTINCT FROM n.to_id, 'to_id', NULL),
    if(o.start_time IS DISTINCT FROM n.start_time, 'start_time', NULL),
    if(o.answer_time IS DISTINCT FROM n.answer_time, 'answer_time', NULL),
    if(o.end_time IS DISTINCT FROM n.end_time, 'end_time', NULL),
    if(o.duration IS DISTINCT FROM n.duration, 'duration', NULL),
    if(o.caller_name IS DISTINCT FROM n.caller_name, 'caller_name', NULL),
    if(o.user_extension IS DISTINCT FROM n.user_extension, 'user_extension', NULL))
    END AS changed_columns,
  o.start_time::DATE AS old_date,
  n.start_time::DATE AS new_date
FROM raw_cdrs o FULL JOIN replace_cdr_day n ON o.cdr_id = n.cdr_id
WHERE changed_columns IS DISTINCT FROM ''
