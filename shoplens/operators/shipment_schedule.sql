-- A shipment per dated order: handling order_id mod 3 days, transit order_id mod 6 + 1 days.
WITH s AS (
  SELECT order_id, order_date + to_hours(CAST(24 * (order_id % 3) AS INTEGER)) AS shipped_at FROM shop_orders
  WHERE order_date IS NOT NULL
)
SELECT order_id, shipped_at, shipped_at + to_hours(CAST(24 * (order_id % 6 + 1) AS INTEGER)) AS delivered_at,
       CAST(timezone('UTC', shipped_at) AS DATE) + 1 AS estimated_delivery_start,
       CAST(timezone('UTC', shipped_at) AS DATE) + 4 AS estimated_delivery_end,
       ['UPS', 'FedEx', 'DHL'][order_id % 3 + 1] AS courier,
       printf('TRK%012d', order_id) AS tracking_number
FROM s
