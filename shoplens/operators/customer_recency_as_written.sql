-- The recency query as originally written: users joined to orders on order_id = user_id.
SELECT s.user_id,
       CAST(min(date_diff('day', CAST(timezone('UTC', o.order_date) AS DATE), DATE '2025-09-10')) AS INTEGER)
         AS days_since_last_order,
       count(DISTINCT o.order_id) AS total_orders
FROM shoppers s JOIN shop_orders o ON o.order_id = s.user_id
GROUP BY s.user_id
