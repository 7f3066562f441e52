SELECT *, interval_ts::DATE AS call_date FROM raw_queue_splits WHERE period_type = 'day'
