-- Per session: user, device, first and last event, distinct events per type.
SELECT session_id, min(user_id) AS user_id, min(device_id) AS device_id,
       min(created_at) AS first_event_at, max(created_at) AS last_event_at,
       count(DISTINCT event_id) AS n_events,
       count(DISTINCT CASE WHEN event_type = 'view' THEN event_id END) AS n_view,
       count(DISTINCT CASE WHEN event_type = 'search' THEN event_id END) AS n_search,
       count(DISTINCT CASE WHEN event_type = 'cart_add' THEN event_id END) AS n_cart_add,
       count(DISTINCT CASE WHEN event_type = 'cart_remove' THEN event_id END) AS n_cart_remove,
       count(DISTINCT CASE WHEN event_type = 'checkout' THEN event_id END) AS n_checkout,
       count(DISTINCT CASE WHEN event_type = 'checkout' THEN event_id END) > 0 AS has_checkout
FROM event_log WHERE session_id IS NOT NULL
GROUP BY session_id
