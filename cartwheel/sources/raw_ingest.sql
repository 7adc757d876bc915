-- Rows read, loaded and quarantined per raw table (NULL or repeated key, or JSON that does not parse).
WITH checks AS (
    SELECT 'login_events' AS table_name,
           event_id IS NULL OR count(*) OVER (PARTITION BY event_id) > 1
           OR (parameters IS NOT NULL AND NOT coalesce(json_valid(parameters), FALSE)) AS bad
    FROM login_events
    UNION ALL
    SELECT 'signup_events', signup_id IS NULL OR count(*) OVER (PARTITION BY signup_id) > 1 FROM signup_events
    UNION ALL
    SELECT 'session_events',
           event_id IS NULL OR count(*) OVER (PARTITION BY event_id) > 1
           OR (parameters IS NOT NULL AND NOT coalesce(json_valid(parameters), FALSE))
    FROM session_events
    UNION ALL
    SELECT 'shop_orders', order_id IS NULL OR count(*) OVER (PARTITION BY order_id) > 1 FROM shop_orders
    UNION ALL
    SELECT 'order_items', order_item_id IS NULL OR count(*) OVER (PARTITION BY order_item_id) > 1 FROM order_items
    UNION ALL
    SELECT 'products', product_id IS NULL OR count(*) OVER (PARTITION BY product_id) > 1 FROM products
    UNION ALL
    SELECT 'order_status_events', status_event_id IS NULL OR count(*) OVER (PARTITION BY status_event_id) > 1
    FROM order_status_events
    UNION ALL
    SELECT 'refund_return_events',
           event_id IS NULL OR count(*) OVER (PARTITION BY event_id) > 1
           OR (returned_items IS NOT NULL AND NOT coalesce(json_valid(returned_items), FALSE))
    FROM refund_return_events
)
SELECT table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT bad) AS rows_loaded,
       count(*) FILTER (WHERE bad) AS rows_quarantined
FROM checks GROUP BY table_name
