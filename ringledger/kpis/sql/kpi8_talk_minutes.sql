-- uses: kpi_daily
SELECT call_date, kpi8_avg_min_english, kpi8_avg_min_french, kpi8_avg_min_ai FROM kpi_daily
