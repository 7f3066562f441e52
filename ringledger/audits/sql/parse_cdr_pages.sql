-- uses: listed_records, counted_pages, cdr_fetch_status
WITH records AS (
  SELECT
    r.*,
    if(json_type(record, 'to') = 'OBJECT', record -> '$.to.id', record -> 'to_id') AS dialled,
    [record -> 'id', dialled, record -> 'caller_name', record -> 'user'] AS texts,
    [record ->> 'start_time', record ->> 'answer_time', record ->> 'end_time'] AS moments,
    if(json_exists(record, 'duration'), record ->> 'duration', '0') AS length
  FROM listed_records r
  JOIN cdr_fetch_status f USING (account_id, target_date)
  WHERE feed = 'cdrs' AND f.status = 'complete' AND page_no BETWEEN 1 AND stop_page
    AND response_id IN (SELECT response_id FROM counted_pages)
), typed AS (
  SELECT
    *,
    [try_cast(regexp_replace(m, '(:[\d.]+)(Z|[+-][\d:]+)$', '\1') AS TIMESTAMP) FOR m IN moments]
      AS times,
    try_cast(round_even(try_cast(length AS DOUBLE), 0) AS INT) AS seconds
  FROM records
), judged AS (
  SELECT *, CASE
    WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
    WHEN (record ->> 'id') IS NULL THEN 'no_id'
    WHEN list_count(times) < list_count(moments)
      OR (seconds IS NULL AND length IS NOT NULL)
      OR list_has_any([json_type(t) FOR t IN texts], ['DOUBLE', 'BOOLEAN', 'ARRAY', 'OBJECT'])
      THEN 'bad_value' END AS problem
  FROM typed
)
SELECT
  account_id,
  target_date,
  page_no,
  pos,
  record ->> 'id' AS cdr_id,
  ifnull(dialled, '""'::JSON) ->> '$' AS to_id,
  times[1] AS start_time,
  times[2] AS answer_time,
  times[3] AS end_time,
  seconds AS duration,
  ifnull(record -> 'caller_name', '""'::JSON) ->> '$' AS caller_name,
  record ->> 'user' AS user_extension,
  problem
FROM judged
WHERE problem IS NULL
UNION ALL BY NAME
SELECT account_id, target_date, page_no, pos, problem FROM judged WHERE problem IS NOT NULL
