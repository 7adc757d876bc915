-- Orders staged at as_of = 2025-12-01 00:00:00.
SELECT order_id,
       CAST(order_date AS DATE) AS order_date,
       CAST(hour(order_date) AS INTEGER) AS order_hour,
       user_id, session_id, subtotal, discount_amount, tax, shipping, total,
       TIMESTAMP '2025-12-01 00:00:00' AS load_timestamp,
       date_trunc('second', order_date + INTERVAL 500 MILLISECOND) AS event_timestamp
FROM shop_orders
