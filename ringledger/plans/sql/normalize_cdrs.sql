-- uses: parse_cdr_pages
SELECT
  * EXCLUDE (account_id, target_date, page_no, pos, problem),
  'daily-' || target_date AS ingestion_batch
FROM parse_cdr_pages
WHERE problem IS NULL
