-- Status log staged at as_of = 2025-12-01 00:00:00.
SELECT status_event_id,
       CAST("timestamp" AS DATE) AS order_status_date,
       CAST(hour("timestamp") AS INTEGER) AS order_status_hour,
       order_id, status, tracking_number, carrier, notes,
       TIMESTAMP '2025-12-01 00:00:00' AS load_timestamp,
       date_trunc('second', "timestamp" + INTERVAL 500 MILLISECOND) AS event_timestamp
FROM order_status_events
