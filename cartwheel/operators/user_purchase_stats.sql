-- Per-user first and last order date and order count.
SELECT user_id,
       min(CAST(order_date AS DATE)) AS first_purchase_date,
       max(CAST(order_date AS DATE)) AS last_purchase_date,
       count(*) AS total_orders
FROM shop_orders
GROUP BY user_id
