-- Pairs of products found in one order.
WITH baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
each AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, ea.n AS orders_a, eb.n AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (ea.n * eb.n) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN each ea ON ea.product_id = a.product_id JOIN each eb ON eb.product_id = b.product_id
GROUP BY a.product_id, b.product_id, ea.n, eb.n
