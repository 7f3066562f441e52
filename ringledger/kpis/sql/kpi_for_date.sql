-- uses: kpi_daily
SELECT * FROM kpi_daily SEMI JOIN validation_days USING (call_date)
