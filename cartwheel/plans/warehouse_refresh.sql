-- Rows of each published model after a refresh at 2025-12-01 00:00:00 (run_date 2025-12-01).
SELECT 'stg_login_events' AS model, 'staging' AS layer, count(*) AS rows FROM login_events
UNION ALL SELECT 'stg_signup_events', 'staging', count(*) FROM signup_events
UNION ALL SELECT 'stg_session_events', 'staging', count(*) FROM session_events
UNION ALL SELECT 'stg_orders', 'staging', count(*) FROM shop_orders
UNION ALL SELECT 'stg_order_items', 'staging', count(*) FROM order_items
UNION ALL SELECT 'stg_products', 'staging', count(*) FROM products
UNION ALL SELECT 'stg_order_status_events', 'staging', count(*) FROM order_status_events
UNION ALL SELECT 'stg_refund_return_events', 'staging', count(*) FROM refund_return_events
UNION ALL SELECT 'dim_user', 'marts', count(*) FROM signup_events
UNION ALL SELECT 'dim_date', 'marts', 2190
UNION ALL SELECT 'dim_product', 'marts', (
    SELECT count(*) FROM products p
    LEFT JOIN (
        SELECT DISTINCT i.product_id, i.unit_price FROM order_items i
        WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE CAST(order_date AS DATE) = DATE '2025-12-01')
    ) d ON p.product_id = d.product_id
)
