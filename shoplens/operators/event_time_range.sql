-- Earliest and latest event time.
SELECT min(created_at) AS min_created_at, max(created_at) AS max_created_at FROM event_log
