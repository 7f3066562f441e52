-- uses: counted_pages
WITH RECURSIVE walk AS (
  SELECT DISTINCT account_id, target_date, 0 AS page_no, 'continues' AS status, 0::BIGINT AS n
  FROM cdr_pages
  UNION ALL
  SELECT
    w.account_id, w.target_date, w.page_no + 1, ifnull(p.status, 'missing_page'), w.n + p.n_records
  FROM walk w
  LEFT JOIN counted_pages p
    ON p.account_id = w.account_id AND p.target_date = w.target_date AND p.page_no = w.page_no + 1
  WHERE w.status = 'continues'
)
SELECT account_id, target_date, status, page_no AS stop_page, n AS n_records
FROM walk
WHERE status <> 'continues'
