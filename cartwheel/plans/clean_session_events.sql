-- One row per event, with the number of rows stored for it.
SELECT min(event_id) AS event_id, "timestamp", user_id, session_id, event_type, parameters, count(*) AS copies
FROM session_events
GROUP BY "timestamp", user_id, session_id, event_type, parameters
