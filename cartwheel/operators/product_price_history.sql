-- Price periods of the product snapshot from 2025-09-29 to 2025-12-01.
WITH sold AS (
    SELECT DISTINCT i.product_id, CAST(o.order_date AS DATE) AS day, i.unit_price
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
),
days AS (
    SELECT DISTINCT p.product_id, coalesce(s.unit_price, p.product_price) AS product_price, CAST(g.d AS DATE) AS day
    FROM products p
    CROSS JOIN generate_series(DATE '2025-09-29', DATE '2025-12-01', INTERVAL 1 DAY) g(d)
    LEFT JOIN sold s ON s.product_id = p.product_id AND s.day = CAST(g.d AS DATE)
),
starts AS (
    SELECT *, CASE WHEN lag(day) OVER w = day - 1 THEN 0 ELSE 1 END AS is_start
    FROM days WINDOW w AS (PARTITION BY product_id, product_price ORDER BY day)
),
runs AS (
    SELECT *, sum(is_start) OVER (PARTITION BY product_id, product_price ORDER BY day) AS run FROM starts
)
SELECT product_id, product_price, min(day) AS valid_from, max(day) AS valid_to
FROM runs GROUP BY product_id, product_price, run
