-- uses: kpi_daily
SELECT
  unnest(generate_series(min(start_time)::DATE, max(start_time)::DATE, INTERVAL 1 DAY))::DATE
    AS call_date
FROM raw_cdrs
EXCEPT
SELECT call_date FROM kpi_daily
