-- Sessions per start day and how many reached each funnel step.
WITH per_session AS (
    SELECT session_id, min("timestamp") AS start,
           max(CASE WHEN event_type = 'product_view' THEN 1 ELSE 0 END) AS product_view,
           max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS add_to_cart,
           max(CASE WHEN event_type = 'checkout_start' THEN 1 ELSE 0 END) AS checkout_start,
           max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchase
    FROM session_events WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT CAST(start AS DATE) AS day, count(*) AS sessions,
       sum(product_view) AS product_view_sessions, sum(add_to_cart) AS add_to_cart_sessions,
       sum(checkout_start) AS checkout_start_sessions, sum(purchase) AS purchase_sessions
FROM per_session WHERE start IS NOT NULL GROUP BY 1
