-- uses: kpi_daily
SELECT call_date, kpi1_total_incoming, kpi3_english, kpi4_french, kpi5_ai FROM kpi_daily
