-- One VIEWED edge per known customer and Product, stamped with the times of the views with the smallest and largest event id.
WITH op AS (
  SELECT v.sku, v.product_id
  FROM variants v
  JOIN products p ON p.product_id = v.product_id AND p.status = 'active'
  JOIN categories c ON c.category_id = p.category_id
  WHERE v.status = 'active'
)
SELECT e.user_id, op.product_id, arg_min_null(e.created_at, e.event_id) AS first_ts, arg_max_null(e.created_at, e.event_id) AS last_ts
FROM (SELECT DISTINCT * FROM event_log) e
JOIN op ON op.sku = e.sku
WHERE e.event_type = 'view' AND e.user_id IN (SELECT user_id FROM shoppers)
GROUP BY e.user_id, op.product_id
