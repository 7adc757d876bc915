-- Unfinished orders with their status at 2025-12-01 00:00:00.
WITH latest AS (
    SELECT order_id, status, "timestamp"
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, status_event_id DESC) AS rn
        FROM order_status_events
        WHERE "timestamp" <= TIMESTAMP '2025-12-01 00:00:00'
    )
    WHERE rn = 1
)
SELECT o.order_id, o.order_date, CASE WHEN l.order_id IS NULL THEN 'new' ELSE l.status END AS current_status, l."timestamp" AS status_timestamp
FROM shop_orders o
LEFT JOIN latest l ON o.order_id = l.order_id
WHERE o.order_date <= TIMESTAMP '2025-12-01 00:00:00'
  AND NOT EXISTS (
      SELECT 1 FROM order_status_events t
      WHERE t.order_id = o.order_id AND t.status IN ('final', 'refunded')
  )
