SELECT *, date_start AS call_date FROM raw_queue_stats WHERE date_start = date_end
