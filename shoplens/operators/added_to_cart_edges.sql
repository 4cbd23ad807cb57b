-- One edge per distinct cart_add event of a known customer on an active variant.
SELECT DISTINCT e.event_id, e.user_id, e.sku, e.created_at AS ts, e.session_id, e.device_id
FROM event_log e
WHERE e.event_type = 'cart_add'
  AND e.user_id IN (SELECT user_id FROM shoppers)
  AND e.sku IN (SELECT sku FROM variants WHERE status = 'active')
