-- Linked, NULL and orphan rows of each link between the raw tables.
SELECT 'session_events' AS child_table, 'session_id' AS column_name, 'login_events' AS parent_table,
       count(*) FILTER (session_id IN (SELECT session_id FROM login_events WHERE session_id IS NOT NULL)) AS linked_rows,
       count(*) FILTER (session_id IS NULL) AS null_rows,
       count(*) FILTER (session_id NOT IN (SELECT session_id FROM login_events WHERE session_id IS NOT NULL)) AS orphan_rows
FROM session_events
UNION ALL
SELECT 'session_events' AS child_table, 'user_id' AS column_name, 'login_events' AS parent_table,
       count(*) FILTER (user_id IN (SELECT user_id FROM login_events WHERE user_id IS NOT NULL)) AS linked_rows,
       count(*) FILTER (user_id IS NULL) AS null_rows,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM login_events WHERE user_id IS NOT NULL)) AS orphan_rows
FROM session_events
UNION ALL
SELECT 'shop_orders' AS child_table, 'session_id' AS column_name, 'login_events' AS parent_table,
       count(*) FILTER (session_id IN (SELECT session_id FROM login_events WHERE session_id IS NOT NULL)) AS linked_rows,
       count(*) FILTER (session_id IS NULL) AS null_rows,
       count(*) FILTER (session_id NOT IN (SELECT session_id FROM login_events WHERE session_id IS NOT NULL)) AS orphan_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS child_table, 'user_id' AS column_name, 'login_events' AS parent_table,
       count(*) FILTER (user_id IN (SELECT user_id FROM login_events WHERE user_id IS NOT NULL)) AS linked_rows,
       count(*) FILTER (user_id IS NULL) AS null_rows,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM login_events WHERE user_id IS NOT NULL)) AS orphan_rows
FROM shop_orders
UNION ALL
SELECT 'signup_events' AS child_table, 'user_id' AS column_name, 'login_events' AS parent_table,
       count(*) FILTER (user_id IN (SELECT user_id FROM login_events WHERE user_id IS NOT NULL)) AS linked_rows,
       count(*) FILTER (user_id IS NULL) AS null_rows,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM login_events WHERE user_id IS NOT NULL)) AS orphan_rows
FROM signup_events
UNION ALL
SELECT 'order_items' AS child_table, 'order_id' AS column_name, 'shop_orders' AS parent_table,
       count(*) FILTER (order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS linked_rows,
       count(*) FILTER (order_id IS NULL) AS null_rows,
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS child_table, 'product_id' AS column_name, 'products' AS parent_table,
       count(*) FILTER (product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS linked_rows,
       count(*) FILTER (product_id IS NULL) AS null_rows,
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphan_rows
FROM order_items
UNION ALL
SELECT 'order_status_events' AS child_table, 'order_id' AS column_name, 'shop_orders' AS parent_table,
       count(*) FILTER (order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS linked_rows,
       count(*) FILTER (order_id IS NULL) AS null_rows,
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_rows
FROM order_status_events
UNION ALL
SELECT 'refund_return_events' AS child_table, 'order_id' AS column_name, 'shop_orders' AS parent_table,
       count(*) FILTER (order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS linked_rows,
       count(*) FILTER (order_id IS NULL) AS null_rows,
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_rows
FROM refund_return_events
