-- uses: kpis_by_scope
SELECT * FROM kpis_by_scope WHERE centre_id IS NOT NULL
