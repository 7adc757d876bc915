-- Refunds and returns staged at as_of = 2025-12-01 00:00:00.
SELECT event_id,
       CAST(event_date AS DATE) AS refund_return_date,
       CAST(hour(event_date) AS INTEGER) AS refund_return_hour,
       order_id, event_type, refund_amount, returned_items, reason, status,
       TIMESTAMP '2025-12-01 00:00:00' AS load_timestamp,
       date_trunc('second', event_date + INTERVAL 500 MILLISECOND) AS event_timestamp
FROM refund_return_events
