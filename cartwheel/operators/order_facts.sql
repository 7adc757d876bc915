-- Orders with lines, status and refunds at 2025-12-01 00:00:00.
SELECT o.order_id, o.user_id, o.order_date,
       CASE WHEN o.user_id IS NOT NULL
            THEN row_number() OVER (PARTITION BY o.user_id ORDER BY o.order_date NULLS LAST, o.order_id) END AS order_number,
       (SELECT count(*) FROM order_items i WHERE i.order_id = o.order_id) AS line_count,
       coalesce((SELECT sum(quantity) FROM order_items i WHERE i.order_id = o.order_id), 0) AS unit_count,
       CASE WHEN e.order_id IS NULL THEN 'new' ELSE e.status END AS current_status,
       (SELECT min(s."timestamp") FROM order_status_events s
        WHERE s.order_id = o.order_id AND s.status = 'shipped' AND s."timestamp" <= TIMESTAMP '2025-12-01') AS shipped_at,
       (SELECT min(s."timestamp") FROM order_status_events s
        WHERE s.order_id = o.order_id AND s.status = 'delivered' AND s."timestamp" <= TIMESTAMP '2025-12-01') AS delivered_at,
       o.total,
       coalesce(r.refunded, 0) AS refunded,
       o.total - coalesce(r.refunded, 0) AS net_total
FROM shop_orders o
LEFT JOIN (
    SELECT order_id, status FROM order_status_events
    WHERE "timestamp" <= TIMESTAMP '2025-12-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, status_event_id DESC) = 1
) e ON e.order_id = o.order_id
LEFT JOIN (
    SELECT order_id, sum(refund_amount) AS refunded FROM refund_return_events
    WHERE event_date <= TIMESTAMP '2025-12-01' GROUP BY order_id
) r ON r.order_id = o.order_id
