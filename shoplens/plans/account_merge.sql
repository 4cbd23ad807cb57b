-- Surviving accounts by email, with the rows that belong to each.
WITH members AS (
  SELECT *, min(user_id) OVER (PARTITION BY lower(email)) AS survivor FROM shoppers
), owned AS (
  SELECT survivor, name, n FROM members JOIN (
    SELECT user_id, 'sessions' AS name, count(*) AS n FROM web_sessions GROUP BY user_id
    UNION ALL SELECT user_id, 'carts', count(*) FROM carts GROUP BY user_id
    UNION ALL SELECT user_id, 'orders', count(*) FROM shop_orders GROUP BY user_id
    UNION ALL SELECT user_id, 'events', count(DISTINCT event_id) FROM event_log GROUP BY user_id
  ) USING (user_id)
)
SELECT survivor AS user_id, min_by(email, user_id) AS email,
       (SELECT f.first_name FROM members f WHERE f.survivor = m.survivor AND f.first_name IS NOT NULL ORDER BY f.user_id LIMIT 1) AS first_name,
       (SELECT l.last_name FROM members l WHERE l.survivor = m.survivor AND l.last_name IS NOT NULL ORDER BY l.user_id LIMIT 1) AS last_name,
       count(*) AS accounts,
       (SELECT count(DISTINCT d.device_id) FROM (SELECT unnest(devices) AS d FROM members x WHERE x.survivor = m.survivor)) AS devices,
       (SELECT coalesce(sum(n), 0) FROM owned o WHERE o.survivor = m.survivor AND name = 'sessions') AS sessions,
       (SELECT coalesce(sum(n), 0) FROM owned o WHERE o.survivor = m.survivor AND name = 'carts') AS carts,
       (SELECT coalesce(sum(n), 0) FROM owned o WHERE o.survivor = m.survivor AND name = 'orders') AS orders,
       (SELECT coalesce(sum(n), 0) FROM owned o WHERE o.survivor = m.survivor AND name = 'events') AS events
FROM members m GROUP BY survivor
