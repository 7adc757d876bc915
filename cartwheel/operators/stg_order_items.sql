-- Order lines staged at as_of = 2025-12-01 00:00:00.
SELECT order_item_id, order_id, product_id, product_name, product_category,
       quantity, unit_price, line_total,
       TIMESTAMP '2025-12-01 00:00:00' AS load_timestamp
FROM order_items
