-- Order lines of known orders and products, once per payment of the order.
WITH pay AS (
  SELECT o.order_id, unnest(o.payments) AS p FROM shop_orders o
)
SELECT o.user_id, o.order_id, o.order_date, o.status AS order_status, o.shipping_option,
       pay.p.payment_txn_id AS payment_txn_id, pay.p.payment_type AS payment_type,
       pay.p.status AS payment_status, oi.order_item_id, oi.quantity,
       p.name AS product_name, p.brand
FROM order_items oi
JOIN shop_orders o ON o.order_id = oi.order_id
JOIN variants v ON v.sku = oi.sku
JOIN products p ON p.product_id = v.product_id
LEFT JOIN pay ON pay.order_id = o.order_id
