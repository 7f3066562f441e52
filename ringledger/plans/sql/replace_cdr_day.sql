-- A row stays unless a later step deletes its date or resends its id.
-- uses: cdr_fetch_status, parse_cdr_pages
WITH records AS (
  SELECT * EXCLUDE (problem), 'daily-' || target_date AS ingestion_batch
  FROM parse_cdr_pages
  WHERE problem IS NULL
    AND target_date NOT IN (SELECT target_date FROM cdr_fetch_status WHERE status <> 'complete')
), newest AS (
  FROM (SELECT * EXCLUDE (ingested_at) FROM raw_cdrs UNION ALL BY NAME FROM records)
  QUALIFY row_number() OVER (
    PARTITION BY cdr_id
    ORDER BY target_date DESC NULLS LAST, account_id DESC, page_no DESC, pos DESC) = 1
)
SELECT * EXCLUDE (account_id, target_date, page_no, pos)
FROM newest n
WHERE NOT EXISTS (
  FROM records later
  WHERE later.target_date = n.start_time::DATE AND (later.target_date > n.target_date) IS NOT FALSE)
