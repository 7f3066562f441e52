-- uses: kpis_by_scope
SELECT * EXCLUDE (centre_id) FROM kpis_by_scope WHERE centre_id IS NULL
