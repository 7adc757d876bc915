-- Sessions with their login, visit and orders.
WITH signed_in AS (
    SELECT session_id, user_id, "timestamp",
           CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.device_type') END AS device_type,
           CASE WHEN json_valid(parameters) THEN json_extract_string(parameters, '$.country') END AS country
    FROM login_events
    WHERE status = 'success' AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY "timestamp" NULLS LAST, event_id) = 1
),
first_event AS (
    SELECT session_id, user_id FROM session_events WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY "timestamp" NULLS LAST, event_id) = 1
),
visits AS (
    SELECT session_id, count(*) AS event_count,
           min("timestamp") FILTER (event_type IS DISTINCT FROM 'review_submit') AS visit_start,
           max("timestamp") FILTER (event_type IS DISTINCT FROM 'review_submit') AS visit_end,
           count(*) FILTER (event_type = 'search') AS searches,
           count(DISTINCT CASE WHEN event_type = 'product_view' AND json_valid(parameters)
                               THEN json_extract_string(parameters, '$.product_id') END) AS products_viewed
    FROM session_events GROUP BY session_id
),
ids AS (SELECT session_id FROM signed_in UNION SELECT session_id FROM first_event)
SELECT ids.session_id,
       CASE WHEN l.session_id IS NOT NULL THEN l.user_id ELSE f.user_id END AS user_id,
       l."timestamp" AS login_time, l.device_type, l.country,
       coalesce(v.event_count, 0) AS event_count, v.visit_start, v.visit_end,
       coalesce(v.searches, 0) AS searches, coalesce(v.products_viewed, 0) AS products_viewed,
       (SELECT count(*) FROM shop_orders o WHERE o.session_id = ids.session_id) AS order_count,
       coalesce((SELECT sum(total) FROM shop_orders o WHERE o.session_id = ids.session_id), 0) AS revenue
FROM ids
LEFT JOIN signed_in l ON l.session_id = ids.session_id
LEFT JOIN first_event f ON f.session_id = ids.session_id
LEFT JOIN visits v ON v.session_id = ids.session_id
