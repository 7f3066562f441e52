WITH lags AS (
  SELECT
    start_time::DATE AS call_date,
    (ingested_at::DATE - start_time::DATE)::INT AS lag_days,
    count(*) AS n_rows,
    count(*) FILTER (ingestion_batch IS DISTINCT FROM 'daily-' || start_time::DATE) AS n_stray
  FROM raw_cdrs
  WHERE lag_days IS NOT NULL
  GROUP BY ALL
)
SELECT
  *,
  sum(n_rows) OVER (PARTITION BY call_date ORDER BY lag_days) * 100
    / sum(n_rows) OVER (PARTITION BY call_date) AS pct_arrived
FROM lags
