-- uses: judged_days
SELECT * EXCLUDE (updated_at) REPLACE (
  if(id = 1 AND EXISTS (FROM judged_days WHERE call_date IS NOT NULL AND NOT invariant_pass),
    'blocked', state) AS state)
FROM trust_state
UNION ALL BY NAME
SELECT 1 AS id, 'blocked' AS state WHERE 1 NOT IN (SELECT id FROM trust_state)
