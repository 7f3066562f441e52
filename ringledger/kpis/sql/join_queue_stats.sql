-- uses: kpi_daily
SELECT call_date, kpi1_total_incoming, kpi2_dropped_cdr, kpi2_dropped_queue FROM kpi_daily
