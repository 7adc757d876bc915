-- Row count of each raw table.
SELECT 'login_events' AS table_name, count(*) AS row_count FROM login_events
UNION ALL SELECT 'signup_events', count(*) FROM signup_events
UNION ALL SELECT 'session_events', count(*) FROM session_events
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'order_status_events', count(*) FROM order_status_events
UNION ALL SELECT 'refund_return_events', count(*) FROM refund_return_events
