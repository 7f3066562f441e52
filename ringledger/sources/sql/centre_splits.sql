-- Day volumes of tracked queues, with their centre.
-- uses: filter_day_splits
SELECT s.*, centre_id FROM filter_day_splits s JOIN tracked_queues USING (queue_id)
