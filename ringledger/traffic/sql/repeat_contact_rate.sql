-- uses: centre_calls
WITH contacts AS (
  SELECT *, EXISTS (
    FROM centre_calls later
    WHERE later.centre_id = c.centre_id AND later.caller_name = c.caller_name
      AND later.start_time > c.start_time + INTERVAL 1 HOUR
      AND later.start_time <= c.start_time + INTERVAL 168 HOUR) AS is_repeated
  FROM centre_calls c
  WHERE is_known AND answer_time IS NOT NULL
)
SELECT
  centre_id,
  date_trunc('week', call_date)::DATE AS week_start,
  count(*) AS n_contacts,
  count(*) FILTER (is_repeated) AS n_repeated,
  n_repeated * 100 / n_contacts AS repeat_pct
FROM contacts
GROUP BY centre_id, week_start
