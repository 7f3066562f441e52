-- One-day statistics of tracked queues, with their centre.
-- uses: filter_single_day_stats
SELECT s.*, centre_id FROM filter_single_day_stats s JOIN tracked_queues USING (queue_id)
