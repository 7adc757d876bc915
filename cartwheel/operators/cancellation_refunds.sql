-- Refunds owed for refunded events that follow a cancellation.
WITH ordered AS (
    SELECT status_event_id, order_id, status, "timestamp",
           lag(status) OVER (PARTITION BY order_id ORDER BY "timestamp", status_event_id) AS prev_status
    FROM order_status_events
    WHERE order_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT x.status_event_id, x.order_id, 'refund' AS event_type, x."timestamp" AS event_date,
       o.total AS refund_amount, CAST(NULL AS VARCHAR) AS returned_items,
       'customer_cancelled' AS reason, 'completed' AS status
FROM ordered x
LEFT JOIN shop_orders o ON x.order_id = o.order_id
WHERE x.status = 'refunded' AND x.prev_status = 'cancelled'
