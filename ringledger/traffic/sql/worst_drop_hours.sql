-- uses: stream_hourly_kpis
SELECT
  centre_id,
  date_trunc('month', hour_start)::DATE AS month,
  (row_number() OVER (PARTITION BY centre_id, month ORDER BY abandoned DESC, hour_start))::INT
    AS place,
  hour_start,
  incoming,
  abandoned,
  abandoned * 100 / incoming AS pct_dropped
FROM stream_hourly_kpis
WHERE abandoned > 0
QUALIFY place <= 5
