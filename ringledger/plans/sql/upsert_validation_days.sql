-- uses: validate_days
SELECT * FROM validate_days
