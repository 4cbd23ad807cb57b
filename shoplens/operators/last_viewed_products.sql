-- Five latest resolved views per known user, newest first.
WITH views AS (
  SELECT DISTINCT e.event_id, e.user_id, e.sku, e.created_at, v.product_id
  FROM event_log e
  JOIN variants v ON v.sku = e.sku
  JOIN products p ON p.product_id = v.product_id
  JOIN shoppers s ON s.user_id = e.user_id
  WHERE e.event_type = 'view' AND e.created_at IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, event_id DESC) AS rn
  FROM views
)
SELECT r.user_id, CAST(r.rn AS INTEGER) AS rn, r.event_id, s.first_name, s.last_name, r.sku,
       p.name, p.brand, p.description
FROM ranked r
JOIN shoppers s ON s.user_id = r.user_id
JOIN products p ON p.product_id = r.product_id
WHERE r.rn <= 5
