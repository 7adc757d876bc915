-- Refund and return rows per event type.
SELECT event_type, count(*) AS event_count FROM refund_return_events GROUP BY event_type
