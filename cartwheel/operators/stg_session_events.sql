-- Clickstream events staged at as_of = 2025-12-01 00:00:00.
SELECT event_id,
       CAST("timestamp" AS DATE) AS session_date,
       CAST(hour("timestamp") AS INTEGER) AS session_hour,
       user_id, session_id, event_type, parameters,
       TIMESTAMP '2025-12-01 00:00:00' AS load_timestamp,
       date_trunc('second', "timestamp" + INTERVAL 500 MILLISECOND) AS event_timestamp
FROM session_events
