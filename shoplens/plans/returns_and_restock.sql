-- Inventory snapshot after netting all-time restocked returns against sales.
WITH moves AS (
  SELECT oi.sku, -coalesce(oi.quantity, 0) AS delta
  FROM order_items oi JOIN shop_orders o ON o.order_id = oi.order_id
  WHERE o.status <> 'cancelled'
  UNION ALL
  SELECT oi.sku, coalesce(r.quantity, 0)
  FROM return_items r JOIN order_items oi ON oi.order_item_id = r.order_item_id
  WHERE r.return_status IN ('received', 'refunded')
), d AS (SELECT sku, sum(delta) AS delta FROM moves GROUP BY sku HAVING sum(delta) <> 0),
n AS (
  SELECT i.sku, CASE WHEN d.delta IS NULL THEN i.qty_available
                     ELSE CAST(greatest(i.qty_available + d.delta, 0) AS INTEGER) END AS q,
         i.qty_available AS old_q, i.qty_reserved, i.updated_at
  FROM inventory i LEFT JOIN d ON d.sku = i.sku
)
SELECT sku, q AS qty_available, qty_reserved,
       CASE WHEN q IS NOT DISTINCT FROM old_q THEN updated_at ELSE TIMESTAMPTZ '2025-09-10 00:00:00+00' END AS updated_at,
       q > 0 AS in_stock
FROM n
