-- uses: kpi_daily
SELECT call_date, kpi6_pct_dropped FROM kpi_daily
