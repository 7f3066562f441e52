-- uses: logical_calls
SELECT * FROM logical_calls WHERE answer_time IS NOT NULL
