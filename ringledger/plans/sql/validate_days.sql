-- uses: judged_days, no_data_verdict
SELECT old.* REPLACE (
  new.call_date AS call_date, new.invariant_pass AS invariant_pass, new.drift_pct AS drift_pct,
  new.drift_status AS drift_status, new.evidence AS evidence)
FROM judged_days new LEFT JOIN validation_days old ON old.call_date = new.call_date
WHERE new.call_date IS NOT NULL
UNION ALL
SELECT old.* REPLACE (
  new.call_date AS call_date, new.invariant_pass AS invariant_pass,
  new.drift_status AS drift_status, new.final_decision AS final_decision)
FROM no_data_verdict new LEFT JOIN validation_days old ON old.call_date = new.call_date
UNION ALL
SELECT *
FROM validation_days
ANTI JOIN judged_days USING (call_date)
ANTI JOIN no_data_verdict USING (call_date)
