WITH dates AS (
  SELECT unnest(generate_series(min(start_time)::DATE, max(start_time)::DATE, INTERVAL 1 DAY))
    AS day
  FROM raw_cdrs
), silent AS (
  SELECT day + to_minutes(unnest(range(8 * 60, 17 * 60))) AS minute FROM dates
  EXCEPT
  SELECT date_trunc('minute', start_time) FROM raw_cdrs
)
SELECT
  min(minute)::DATE AS call_date,
  min(minute) AS silent_from,
  max(minute) + INTERVAL 1 MINUTE AS silent_until,
  count(*)::INT AS n_minutes
FROM (SELECT minute, minute - to_minutes(row_number() OVER (ORDER BY minute)) AS run FROM silent)
GROUP BY run
HAVING n_minutes >= 60
