-- Gross value, restocking fee (0, 5 or 10% by return_item_id mod 3) and refund per returned line.
WITH base AS (
  SELECT r.return_item_id, oi.sku, CAST(coalesce(v.price, 20.00) AS DECIMAL(10,2)) AS unit_price,
         r.quantity, [0.00, 0.05, 0.10][r.return_item_id % 3 + 1] AS rate
  FROM return_items r
  LEFT JOIN order_items oi ON oi.order_item_id = r.order_item_id
  LEFT JOIN variants v ON v.sku = oi.sku
), priced AS (
  SELECT *, CAST(unit_price * quantity AS DECIMAL(20,2)) AS gross FROM base
), fees AS (
  SELECT *, CAST(round(gross * rate, 2) AS DECIMAL(20,2)) AS restocking_fee FROM priced
)
SELECT return_item_id, sku, unit_price, gross, restocking_fee,
       CAST(CASE WHEN gross IS NULL THEN NULL ELSE greatest(gross - restocking_fee, 0) END AS DECIMAL(20,2)) AS refund_amount
FROM fees
