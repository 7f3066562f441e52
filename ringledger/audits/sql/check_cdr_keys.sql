-- uses: parse_cdr_pages
WITH sent AS (
  SELECT target_date, cdr_id, count(*) AS n_records
  FROM parse_cdr_pages
  WHERE problem IS NULL OR problem = 'no_id'
  GROUP BY ALL
), found AS (
  SELECT *, 'null_key' AS violation FROM sent WHERE cdr_id IS NULL
  UNION ALL
  SELECT *, 'repeated' FROM sent WHERE cdr_id IS NOT NULL AND n_records > 1
  UNION ALL
  SELECT *, 'earlier_batch' FROM sent s
  WHERE EXISTS (FROM sent e WHERE e.cdr_id = s.cdr_id AND e.target_date < s.target_date)
  UNION ALL
  SELECT *, 'stored_elsewhere' FROM sent s
  WHERE EXISTS (
    FROM raw_cdrs c WHERE c.cdr_id = s.cdr_id AND c.start_time::DATE IS DISTINCT FROM s.target_date)
)
SELECT target_date, cdr_id, violation, n_records FROM found
