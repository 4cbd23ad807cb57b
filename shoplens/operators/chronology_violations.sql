-- Events outside their session or the 2025-02-01 .. 2025-09-10 window, and returns before their order.
SELECT DISTINCT 'event_outside_session' AS kind, e.event_id AS entity_id
FROM event_log e JOIN web_sessions s ON s.session_id = e.session_id
WHERE e.created_at < s.created_at OR (s.expires_at IS NOT NULL AND e.created_at > s.expires_at)
UNION
SELECT DISTINCT 'event_outside_window', event_id FROM event_log
WHERE timezone('UTC', created_at) < TIMESTAMP '2025-02-01' OR timezone('UTC', created_at) >= TIMESTAMP '2025-09-10'
UNION
SELECT DISTINCT 'return_before_order', r.return_id
FROM return_items r JOIN shop_orders o ON o.order_id = r.order_id
WHERE r.return_created_at < o.order_date
