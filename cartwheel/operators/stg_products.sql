-- Catalog staged at as_of = 2025-12-01 00:00:00.
SELECT product_id, product_name, product_category, product_price, product_brand,
       TIMESTAMP '2025-12-01 00:00:00' AS load_timestamp,
       date_trunc('second', created_at + INTERVAL 500 MILLISECOND) AS created_timestamp
FROM products
