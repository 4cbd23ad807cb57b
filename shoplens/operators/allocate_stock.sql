-- Greedy stock allocation per SKU in checkout order, as a recursive walk over each SKU's lines.
WITH RECURSIVE ev AS (
  SELECT DISTINCT session_id, event_id, user_id, event_type, sku, metadata_json, created_at
  FROM event_log
  WHERE session_id IS NOT NULL AND created_at IS NOT NULL
    AND event_type IN ('cart_add', 'cart_remove', 'checkout')
), seg AS (
  SELECT *, count(*) FILTER (WHERE event_type = 'checkout') OVER (
              PARTITION BY session_id ORDER BY created_at, event_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS segment
  FROM ev
), adds AS (
  SELECT a.*,
         CASE WHEN json_valid(a.metadata_json)
                   AND regexp_full_match(coalesce(json_extract_string(a.metadata_json, '$.qty'), ''), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(a.metadata_json, '$.qty') AS BIGINT) ELSE 1 END AS qty
  FROM seg a WHERE a.event_type = 'cart_add'
), kept AS (
  SELECT a.* FROM adds a
  WHERE NOT EXISTS (
    SELECT 1 FROM seg r
    WHERE r.event_type = 'cart_remove' AND r.session_id = a.session_id AND r.segment = a.segment
      AND r.sku = a.sku AND (r.created_at > a.created_at OR (r.created_at = a.created_at AND r.event_id > a.event_id)))
), carts AS (
  SELECT session_id, segment,
         CAST(dense_rank() OVER (PARTITION BY session_id ORDER BY segment) AS INTEGER) AS cart_seq
  FROM (SELECT DISTINCT session_id, segment FROM adds)
), closing AS (
  SELECT session_id, segment, created_at AS co_ts, event_id AS co_id, user_id AS co_user
  FROM seg WHERE event_type = 'checkout'
), lines AS (
  SELECT k.session_id, c.cart_seq, k.sku, CAST(sum(coalesce(k.qty, 1)) AS BIGINT) AS quantity,
         any_value(cl.co_id) IS NOT NULL AS closed_by_checkout,
         any_value(cl.co_ts) AS co_ts, any_value(cl.co_id) AS co_id, any_value(cl.co_user) AS co_user
  FROM kept k
  JOIN carts c ON c.session_id = k.session_id AND c.segment = k.segment
  LEFT JOIN closing cl ON cl.session_id = k.session_id AND cl.segment = k.segment
  GROUP BY k.session_id, c.cart_seq, k.sku
  HAVING sum(coalesce(k.qty, 1)) > 0
), checkout_lines AS (
  SELECT l.*, coalesce(greatest(i.qty_available, 0), 0) AS stock,
         row_number() OVER (PARTITION BY l.sku ORDER BY l.co_ts, l.co_id) AS rn
  FROM lines l LEFT JOIN inventory i ON i.sku = l.sku
  WHERE l.closed_by_checkout
), walk AS (
  SELECT sku, CAST(0 AS BIGINT) AS rn, max(stock) AS remaining, NULL::BOOLEAN AS accepted
  FROM checkout_lines GROUP BY sku
  UNION ALL
  SELECT w.sku, l.rn, CASE WHEN l.quantity <= w.remaining THEN w.remaining - l.quantity ELSE w.remaining END,
         l.quantity <= w.remaining
  FROM walk w JOIN checkout_lines l ON l.sku = w.sku AND l.rn = w.rn + 1
), allocated AS (
  SELECT l.session_id, l.cart_seq, l.sku, l.quantity, coalesce(w.accepted, false) AS accepted,
         l.co_ts, l.co_id, l.co_user
  FROM checkout_lines l LEFT JOIN walk w ON w.sku = l.sku AND w.rn = l.rn
)
SELECT session_id, cart_seq, sku, quantity, accepted FROM allocated
