-- Newest status event per order at 2025-12-01 00:00:00.
SELECT order_id, status, "timestamp", status_event_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, status_event_id DESC) AS rn
    FROM order_status_events
    WHERE "timestamp" <= TIMESTAMP '2025-12-01 00:00:00'
)
WHERE rn = 1
