-- The five catalog rows with the smallest product ids.
SELECT * FROM products ORDER BY product_id LIMIT 5
