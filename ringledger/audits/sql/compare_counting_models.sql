-- uses: centre_calls, centre_verdicts, duplicate_calls, merge_call_legs
WITH counted AS (
  SELECT 'one_per_record' AS model, centre_id, start_time FROM centre_calls
  UNION ALL
  SELECT 'without_doubles', centre_id, start_time
  FROM centre_calls ANTI JOIN duplicate_calls USING (cdr_id)
  UNION ALL
  SELECT 'merged_legs', centre_id, start_time FROM merge_call_legs
), days AS (
  SELECT v.centre_id, counting_model, business_hours, offered, count(start_time) AS n
  FROM centre_verdicts v
  CROSS JOIN (VALUES ('one_per_record'), ('without_doubles'), ('merged_legs')) m(counting_model)
  CROSS JOIN (VALUES (false), (true)) h(business_hours)
  LEFT JOIN counted c
    ON c.centre_id = v.centre_id AND start_time::DATE = call_date AND model = counting_model
    AND (NOT business_hours OR hour(start_time) BETWEEN 8 AND 16)
  GROUP BY v.centre_id, call_date, counting_model, business_hours, offered
), judged AS (
  SELECT
    *,
    n = 0 OR offered > n AS fails,
    round(abs(n - offered) * 100::DOUBLE / n * 100) > 200 AS drifts
  FROM days
), totals AS (
  SELECT
    centre_id, counting_model, business_hours,
    sum(n)::BIGINT AS incoming,
    sum(abs(n - offered))::BIGINT AS abs_gap,
    count(*) FILTER (NOT fails AND NOT drifts) AS n_clean,
    count(*) FILTER (NOT fails AND drifts) AS n_review,
    count(*) FILTER (fails) AS n_failed
  FROM judged
  GROUP BY counting_model, business_hours, ROLLUP (centre_id)
)
SELECT *, abs_gap = min(abs_gap) OVER (PARTITION BY centre_id) AS is_best FROM totals
