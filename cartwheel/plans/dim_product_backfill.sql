-- Product snapshot for every day from 2025-09-29 to 2025-12-01.
WITH days AS (
    SELECT CAST(d AS DATE) AS date_key
    FROM generate_series(DATE '2025-09-29', DATE '2025-12-01', INTERVAL 1 DAY) g(d)
),
day_prices AS (
    SELECT DISTINCT i.product_id, CAST(o.order_date AS DATE) AS date_key, i.unit_price
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
)
SELECT p.product_id, p.product_category, p.product_brand, p.product_name,
       CAST(coalesce(dp.unit_price, p.product_price) AS DECIMAL(10,2)) AS product_price,
       d.date_key
FROM products p
CROSS JOIN days d
LEFT JOIN day_prices dp ON dp.product_id = p.product_id AND dp.date_key = d.date_key
