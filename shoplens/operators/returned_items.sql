-- Returned lines of known orders, order lines and products.
SELECT o.user_id, r.order_id, r.return_id, r.return_item_id, r.return_status AS refund_status,
       r.return_created_at, p.name AS product_name, p.brand, r.quantity AS returned_qty,
       r.refund_amount, r.restocking_fee
FROM return_items r
JOIN shop_orders o ON o.order_id = r.order_id
JOIN order_items oi ON oi.order_item_id = r.order_item_id
JOIN variants v ON v.sku = oi.sku
JOIN products p ON p.product_id = v.product_id
