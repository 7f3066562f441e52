-- uses: replace_cdr_day
WITH sides AS (
  SELECT *, answer_time IS NULL AND duration = 0 AS is_abandoned
  FROM (
    SELECT *, true AS is_old FROM raw_cdrs
    UNION ALL BY NAME SELECT *, false AS is_old FROM replace_cdr_day)
)
SELECT
  centre_id,
  start_time::DATE AS call_date,
  count(*) FILTER (is_old) AS old_incoming,
  count(*) FILTER (NOT is_old) AS new_incoming,
  count(*) FILTER (is_old AND is_abandoned) AS old_abandoned,
  count(*) FILTER (NOT is_old AND is_abandoned) AS new_abandoned,
  (new_incoming - old_incoming) * 100 / nullif(old_incoming, 0) AS change_pct
FROM sides JOIN tracked_numbers USING (to_id)
WHERE call_date <= (SELECT max(start_time)::DATE FROM raw_cdrs)
GROUP BY centre_id, call_date
HAVING old_incoming <> new_incoming OR old_abandoned <> new_abandoned
