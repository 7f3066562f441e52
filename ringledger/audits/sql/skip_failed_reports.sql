-- uses: report_coverage
SELECT * FROM report_coverage WHERE status IN ('missing', 'failed')
