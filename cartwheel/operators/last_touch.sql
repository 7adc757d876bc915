-- Every order line with the latest earlier search or view of its product by the same user.
WITH touches AS (
    SELECT event_id, user_id, event_type, "timestamp" AS t,
           CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.product_id') END AS viewed,
           CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.search_query') END AS query
    FROM session_events WHERE event_type IN ('search', 'product_view')
),
found AS (
    SELECT i.order_item_id, s.event_id, s.event_type, s.t
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN touches s ON s.user_id = o.user_id AND s.t < o.order_date
    LEFT JOIN (SELECT DISTINCT product_id, product_name FROM products) p ON p.product_id = i.product_id
    WHERE (s.event_type = 'product_view' AND s.viewed = i.product_id)
       OR (s.event_type = 'search' AND contains(lower(p.product_name), lower(s.query)))
),
latest AS (
    SELECT order_item_id,
           arg_max(struct_pack(event_id, event_type, t), struct_pack(t, event_id)) AS touch,
           arg_max(event_id, struct_pack(t, event_id)) FILTER (event_type = 'search') AS search_event_id
    FROM found GROUP BY order_item_id
)
SELECT i.order_item_id, i.order_id, i.product_id, l.touch.event_id AS touch_event_id,
       l.touch.event_type AS touch_type, l.touch.t AS touch_time, l.search_event_id
FROM order_items i LEFT JOIN latest l ON l.order_item_id = i.order_item_id
