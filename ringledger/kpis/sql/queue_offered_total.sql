-- uses: kpi_daily
SELECT call_date, queue_offered_total FROM kpi_daily
