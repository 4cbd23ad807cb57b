-- Cart adds credited to the surface of the latest earlier view of the same SKU in the same session.
WITH events AS (
  SELECT DISTINCT event_id, session_id, sku, event_type, created_at,
         CASE WHEN json_valid(metadata_json) THEN json_extract_string(metadata_json, '$.surface') END AS surface
  FROM event_log WHERE event_type IN ('view', 'cart_add')
), adds AS (
  SELECT a.event_id, max(struct_pack(created_at := v.created_at, event_id := v.event_id)) AS seen
  FROM events a LEFT JOIN events v
    ON v.event_type = 'view' AND v.session_id = a.session_id AND v.sku = a.sku
   AND (v.created_at < a.created_at OR v.created_at = a.created_at AND v.event_id < a.event_id)
  WHERE a.event_type = 'cart_add' GROUP BY a.event_id
), credited AS (
  SELECT seen.event_id AS view_id, count(*) AS adds FROM adds GROUP BY seen.event_id
)
SELECT true AS seen, surface, count(*) AS views, CAST(coalesce(sum(adds), 0) AS BIGINT) AS adds
FROM events LEFT JOIN credited ON view_id = event_id
WHERE event_type = 'view' GROUP BY surface
UNION ALL
SELECT false, NULL, 0, adds FROM credited WHERE view_id IS NULL
