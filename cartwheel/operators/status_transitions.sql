-- Each status change with its previous status, hours taken and rule checks.
WITH rules(previous_status, status, min_hours, max_hours) AS (
    VALUES ('new', 'placed', 0.0, 0.0), ('placed', 'processing', 1.0, 36.0),
           ('processing', 'cancelled', 25.0, 104.0), ('processing', 'shipped', 24.0, 108.0),
           ('cancelled', 'refunded', 25.0, 80.0), ('shipped', 'delivered', 50.0, 130.0),
           ('delivered', 'returned', 49.0, 732.0), ('delivered', 'final', 336.0, 336.0),
           ('returned', 'refunded', 25.0, 80.0)
),
ordered AS (
    SELECT e.status_event_id, e.order_id, e.status, e."timestamp",
           row_number() OVER w AS rn,
           lag(e.status) OVER w AS prev_status,
           lag(e."timestamp") OVER w AS prev_ts
    FROM order_status_events e
    WHERE e.order_id IS NOT NULL AND e."timestamp" IS NOT NULL
    WINDOW w AS (PARTITION BY e.order_id ORDER BY e."timestamp", e.status_event_id)
),
steps AS (
    SELECT x.status_event_id, x.order_id,
           CASE WHEN x.rn = 1 THEN 'new' ELSE x.prev_status END AS previous_status,
           x.status, x."timestamp",
           epoch_us(x."timestamp" - CASE WHEN x.rn = 1 THEN o.order_date ELSE x.prev_ts END) / 3600000000.0 AS hours_taken
    FROM ordered x
    LEFT JOIN shop_orders o ON x.order_id = o.order_id
)
SELECT s.status_event_id, s.order_id, s.previous_status, s.status, s."timestamp", s.hours_taken,
       r.status IS NOT NULL AS allowed,
       CASE WHEN r.status IS NULL OR s.hours_taken IS NULL THEN NULL
            ELSE s.hours_taken BETWEEN r.min_hours AND r.max_hours END AS in_bounds
FROM steps s
LEFT JOIN rules r ON s.previous_status = r.previous_status AND s.status = r.status
