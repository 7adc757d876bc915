-- Sales by every combination of month, category and brand.
WITH lines AS (
    SELECT i.order_id, i.quantity, i.unit_price * i.quantity AS amount,
           CAST(date_trunc('month', o.order_date) AS DATE) AS month,
           lower(trim(p.product_category)) AS category, p.product_brand AS brand
    FROM order_items i
    LEFT JOIN shop_orders o ON o.order_id = i.order_id
    LEFT JOIN products p ON p.product_id = i.product_id
)
SELECT grouping(month) = 0 AS by_month, grouping(category) = 0 AS by_category, grouping(brand) = 0 AS by_brand,
       month, category, brand, count(DISTINCT order_id) AS order_count,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(amount), 0) AS sales
FROM lines GROUP BY CUBE (month, category, brand)
