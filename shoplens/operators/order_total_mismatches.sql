-- Orders whose stored amounts disagree with their lines, tax and fee.
WITH lt AS (
  SELECT oi.order_id,
         CASE WHEN bool_or(v.price IS NULL OR oi.quantity IS NULL) THEN NULL
              ELSE CAST(sum(v.price * oi.quantity) AS DECIMAL(20,2)) END AS line_total
  FROM order_items oi LEFT JOIN variants v ON v.sku = oi.sku
  GROUP BY oi.order_id
), j AS (
  SELECT o.order_id, o.subtotal_amount,
         CASE WHEN lt.order_id IS NULL THEN CAST(0 AS DECIMAL(20,2)) ELSE lt.line_total END AS line_total,
         o.tax_amount, o.shipping_fee, o.total_amount
  FROM shop_orders o LEFT JOIN lt ON lt.order_id = o.order_id
), flagged AS (
  SELECT *, (total_amount IS DISTINCT FROM subtotal_amount + tax_amount + shipping_fee) AS tb,
         (line_total IS NULL OR subtotal_amount IS DISTINCT FROM line_total) AS sb
  FROM j
)
SELECT order_id, subtotal_amount, line_total, tax_amount, shipping_fee, total_amount,
       CASE WHEN tb AND sb THEN 'both' WHEN tb THEN 'total' ELSE 'subtotal' END AS reason
FROM flagged WHERE tb OR sb
