-- Expected, charged and refunded amounts of every order, and whether they agree.
WITH entries AS (
  SELECT order_id, unnest(payments) AS p FROM shop_orders
), refs AS (
  SELECT p.provider_ref AS ref FROM entries WHERE p.provider_ref IS NOT NULL GROUP BY ref HAVING count(*) > 1
), paid AS (
  SELECT order_id,
         sum(CASE WHEN p.status IN ('authorized', 'captured', 'partially_refunded') THEN coalesce(p.amount, 0) ELSE 0 END) AS charged,
         coalesce(bool_or(p.status IN ('refunded', 'partially_refunded')), false) AS marked,
         coalesce(bool_or(p.provider_ref IN (SELECT ref FROM refs)), false) AS shared
  FROM entries GROUP BY order_id
), owed AS (
  SELECT order_id, sum(coalesce(refund_amount, 0)) AS owed FROM return_items
  WHERE return_status = 'refunded' GROUP BY order_id
), amounts AS (
  SELECT o.order_id,
         CAST(CASE WHEN status IN ('placed', 'cancelled', 'refunded') THEN 0 ELSE coalesce(total_amount, 0) END AS DECIMAL(10,2)) AS expected_amount,
         CAST(coalesce(charged, 0) AS DECIMAL(20,2)) AS charged_amount,
         CAST(coalesce(owed, 0) AS DECIMAL(20,2)) AS refund_owed,
         coalesce(marked, false) AS refund_marked, coalesce(shared, false) AS shared_ref
  FROM shop_orders o LEFT JOIN paid USING (order_id) LEFT JOIN owed USING (order_id)
)
SELECT *, charged_amount = expected_amount AND (refund_owed = 0 OR refund_marked) AND NOT shared_ref AS agrees
FROM amounts
