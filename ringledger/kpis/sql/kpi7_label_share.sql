-- uses: kpi_daily
SELECT call_date, kpi7_pct_english, kpi7_pct_french, kpi7_pct_ai FROM kpi_daily
