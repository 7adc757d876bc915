-- Delivered events with their order's earliest shipped event.
WITH shipped AS (
    SELECT order_id, status_event_id AS shipped_event_id, tracking_number, carrier
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" ASC NULLS LAST, status_event_id) AS rn
        FROM order_status_events
        WHERE status = 'shipped' AND order_id IS NOT NULL
    )
    WHERE rn = 1
)
SELECT d.status_event_id, d.order_id, s.shipped_event_id, s.tracking_number, s.carrier
FROM order_status_events d
LEFT JOIN shipped s ON d.order_id = s.order_id
WHERE d.status = 'delivered'
