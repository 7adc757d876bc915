-- Days in the current status for open orders at 2025-12-01 00:00:00.
WITH latest AS (
    SELECT order_id, status, "timestamp"
    FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, status_event_id DESC) AS rn
        FROM order_status_events
        WHERE "timestamp" <= TIMESTAMP '2025-12-01 00:00:00'
    )
    WHERE rn = 1
),
open_now AS (
    SELECT o.order_id, CASE WHEN l.order_id IS NULL THEN 'new' ELSE l.status END AS current_status, l."timestamp" AS status_timestamp
    FROM shop_orders o
    LEFT JOIN latest l ON o.order_id = l.order_id
    WHERE o.order_date <= TIMESTAMP '2025-12-01 00:00:00'
      AND NOT EXISTS (
          SELECT 1 FROM order_status_events t
          WHERE t.order_id = o.order_id AND t.status IN ('final', 'refunded')
      )
),
aged AS (
    SELECT *,
           CAST(floor(epoch_us(TIMESTAMP '2025-12-01 00:00:00' - status_timestamp) / 86400000000.0) AS INTEGER) AS days_elapsed,
           CASE current_status
               WHEN 'new' THEN 0 WHEN 'placed' THEN 0 WHEN 'processing' THEN 1 WHEN 'cancelled' THEN 1
               WHEN 'shipped' THEN 2 WHEN 'delivered' THEN 2 WHEN 'returned' THEN 1
           END AS min_wait_days
    FROM open_now
)
SELECT order_id, current_status, status_timestamp, days_elapsed, min_wait_days,
       CASE WHEN min_wait_days IS NULL THEN NULL
            WHEN current_status = 'new' THEN TRUE
            ELSE days_elapsed >= min_wait_days END AS next_step_due
FROM aged
