-- Product snapshot for run_date = 2025-11-15.
WITH day_prices AS (
    SELECT DISTINCT i.product_id, i.unit_price
    FROM order_items i
    JOIN (SELECT DISTINCT order_id FROM shop_orders WHERE CAST(order_date AS DATE) = DATE '2025-11-15') o
      ON i.order_id = o.order_id
)
SELECT p.product_id, p.product_category, p.product_brand, p.product_name,
       CAST(coalesce(d.unit_price, p.product_price) AS DECIMAL(10,2)) AS product_price,
       DATE '2025-11-15' AS date_key
FROM products p
LEFT JOIN day_prices d ON p.product_id = d.product_id
