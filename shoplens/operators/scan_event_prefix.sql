-- Every distinct event (no limit).
SELECT DISTINCT event_id, user_id, session_id, device_id, event_type, sku, metadata_json, created_at
FROM event_log
