-- Repeated or NULL keys of the 2025-11-15 product snapshot.
WITH day_prices AS (
    SELECT DISTINCT i.product_id, i.unit_price
    FROM order_items i
    WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE CAST(order_date AS DATE) = DATE '2025-11-15')
),
snapshot AS (
    SELECT p.product_id, DATE '2025-11-15' AS date_key
    FROM products p LEFT JOIN day_prices d ON p.product_id = d.product_id
)
SELECT product_id, date_key, count(*) AS occurrences
FROM snapshot
GROUP BY product_id, date_key
HAVING count(*) > 1 OR product_id IS NULL
