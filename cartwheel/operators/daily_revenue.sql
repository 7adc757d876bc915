-- Per day: orders and amounts by order day, refunds by refund day, net revenue.
WITH rows AS (
    SELECT CAST(order_date AS DATE) AS day, 1 AS is_order, subtotal, discount_amount, tax, shipping, total,
           CAST(NULL AS DECIMAL(10,2)) AS refund_amount
    FROM shop_orders
    UNION ALL
    SELECT CAST(event_date AS DATE), 0, NULL, NULL, NULL, NULL, NULL, refund_amount FROM refund_return_events
)
SELECT day,
       sum(is_order) AS orders,
       CAST(coalesce(sum(subtotal), 0) AS DECIMAL(20,2)) AS gross,
       CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(20,2)) AS discounts,
       CAST(coalesce(sum(tax), 0) AS DECIMAL(20,2)) AS tax,
       CAST(coalesce(sum(shipping), 0) AS DECIMAL(20,2)) AS shipping,
       CAST(coalesce(sum(total), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(refund_amount), 0) AS DECIMAL(20,2)) AS refunds,
       CAST(coalesce(sum(total), 0) - coalesce(sum(refund_amount), 0) AS DECIMAL(20,2)) AS net_revenue
FROM rows
WHERE day IS NOT NULL
GROUP BY day
