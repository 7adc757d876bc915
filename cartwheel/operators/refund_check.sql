-- Refunded events against refund rows and cancellation amounts, per order.
WITH ev AS (
    SELECT order_id, count(*) AS refunded_events
    FROM order_status_events WHERE status = 'refunded' AND order_id IS NOT NULL GROUP BY order_id
),
rr AS (
    SELECT r.order_id,
           count(*) AS refund_rows,
           sum(r.refund_amount) AS refund_total,
           count(*) FILTER (WHERE r.event_type = 'refund') AS refunds,
           count(*) FILTER (WHERE r.event_type = 'refund' AND r.refund_amount <> o.total) AS differs,
           count(*) FILTER (WHERE r.event_type = 'refund' AND (r.refund_amount IS NULL OR o.total IS NULL)) AS unknown
    FROM refund_return_events r
    LEFT JOIN shop_orders o ON r.order_id = o.order_id
    WHERE r.order_id IS NOT NULL
    GROUP BY r.order_id
)
SELECT coalesce(ev.order_id, rr.order_id) AS order_id,
       coalesce(ev.refunded_events, 0) AS refunded_events,
       coalesce(rr.refund_rows, 0) AS refund_rows,
       coalesce(ev.refunded_events, 0) = coalesce(rr.refund_rows, 0) AS counts_match,
       CAST(rr.refund_total AS DECIMAL(20,2)) AS refund_total,
       CASE WHEN coalesce(rr.refunds, 0) = 0 THEN NULL
            WHEN rr.differs > 0 THEN FALSE
            WHEN rr.unknown > 0 THEN NULL
            ELSE TRUE END AS amount_ok
FROM ev FULL OUTER JOIN rr ON ev.order_id = rr.order_id
