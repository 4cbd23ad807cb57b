-- Days from the last order to 2025-09-10 and distinct orders, per known customer.
SELECT s.user_id,
       CAST(min(date_diff('day', CAST(timezone('UTC', o.order_date) AS DATE), DATE '2025-09-10')) AS INTEGER)
         AS days_since_last_order,
       count(DISTINCT o.order_id) AS total_orders
FROM shoppers s JOIN shop_orders o ON o.user_id = s.user_id
GROUP BY s.user_id
