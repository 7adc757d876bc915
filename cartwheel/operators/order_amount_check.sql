-- Stored orders against their lines and their own arithmetic.
WITH lines AS (
    SELECT order_id, count(*) AS line_count, sum(unit_price * quantity) AS line_subtotal
    FROM order_items GROUP BY order_id
)
SELECT o.order_id,
       coalesce(l.line_count, 0) AS line_count,
       o.subtotal AS stored_subtotal,
       CAST(l.line_subtotal AS DECIMAL(22,2)) AS line_subtotal,
       o.subtotal = l.line_subtotal AS subtotal_ok,
       o.total = o.subtotal - o.discount_amount + o.tax + o.shipping AS total_ok
FROM shop_orders o
LEFT JOIN lines l ON o.order_id = l.order_id
