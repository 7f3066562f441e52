-- uses: cdr_fetch_status
SELECT
  target_date,
  count(*) AS n_fetches,
  count(*) FILTER (status = 'complete') AS n_complete,
  count(*) FILTER (status = 'missing_page') AS n_missing_page,
  count(*) FILTER (status = 'bad_page') AS n_bad_page,
  ifnull(sum(n_records), 0)::BIGINT AS n_records,
  bool_and(status = 'complete') AS ready
FROM cdr_fetch_status
GROUP BY ALL
