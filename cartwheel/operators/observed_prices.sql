-- Distinct (product, unit price) pairs sold on 2025-11-15.
SELECT DISTINCT i.product_id, i.unit_price
FROM order_items i
WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE CAST(order_date AS DATE) = DATE '2025-11-15')
