-- Visits, carts, orders, sales, returns and rating per product.
WITH ids AS (
    SELECT product_id FROM products WHERE product_id IS NOT NULL
    UNION SELECT product_id FROM order_items WHERE product_id IS NOT NULL
),
events AS (
    SELECT session_id, event_type, json_extract_string(parameters, '$.product_id') AS product_id,
           CASE WHEN event_type = 'review_submit' AND json_type(parameters, '$.rating') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(parameters, '$.rating') AS INTEGER) END AS rating
    FROM session_events WHERE json_valid(parameters)
),
interest AS (
    SELECT product_id,
           count(DISTINCT session_id) FILTER (event_type = 'product_view') AS view_sessions,
           count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS cart_sessions,
           count(rating) AS review_count, avg(rating) AS avg_rating
    FROM events GROUP BY product_id
),
sold AS (
    SELECT product_id, count(DISTINCT order_id) AS order_count, sum(quantity) AS units, sum(unit_price * quantity) AS sales
    FROM order_items GROUP BY product_id
),
returned_lines AS (
    SELECT unnest(CAST(returned_items AS JSON[])) AS line FROM refund_return_events
    WHERE event_type = 'return' AND json_valid(returned_items) AND json_type(returned_items) = 'ARRAY'
),
returned AS (
    SELECT json_extract_string(line, '$.product_id') AS product_id,
           sum(TRY_CAST(json_extract_string(line, '$.quantity') AS INTEGER)) AS returned_units
    FROM returned_lines GROUP BY 1
)
SELECT ids.product_id, (SELECT max(product_name) FROM products p WHERE p.product_id = ids.product_id) AS product_name,
       coalesce(view_sessions, 0), coalesce(cart_sessions, 0), coalesce(order_count, 0), coalesce(units, 0),
       coalesce(sales, 0), coalesce(returned_units, 0), coalesce(review_count, 0), avg_rating
FROM ids
LEFT JOIN interest USING (product_id) LEFT JOIN sold USING (product_id) LEFT JOIN returned USING (product_id)
