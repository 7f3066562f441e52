SELECT * FROM raw_cdrs SEMI JOIN tracked_numbers USING (to_id)
