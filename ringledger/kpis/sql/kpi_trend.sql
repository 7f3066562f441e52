-- uses: centre_calls
WITH days AS (
  SELECT
    centre_id,
    unnest(generate_series(min(call_date), max(call_date), INTERVAL 1 DAY))::DATE AS day
  FROM centre_calls
  GROUP BY centre_id
), counts AS (
  SELECT
    d.centre_id,
    d.day AS call_date,
    count(*) FILTER (c.call_date = d.day) AS incoming,
    count(*) FILTER (c.call_date > d.day - 7) AS incoming_7d,
    count(*) FILTER (c.call_date > d.day - 7 AND is_abandoned) AS dropped,
    count(*) FILTER (c.call_date = d.day - 7) AS earlier
  FROM days d
  LEFT JOIN centre_calls c ON c.centre_id = d.centre_id AND c.call_date BETWEEN d.day - 7 AND d.day
  GROUP BY d.centre_id, d.day
)
SELECT
  * EXCLUDE (dropped, earlier),
  dropped * 100 / nullif(incoming_7d, 0) AS pct_dropped_7d,
  (incoming - earlier) * 100 / nullif(earlier, 0) AS week_change_pct
FROM counts
