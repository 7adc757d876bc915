-- Clickstream events per event type, largest first.
SELECT event_type, count(*) AS event_count
FROM session_events
GROUP BY event_type
ORDER BY event_count DESC, event_type ASC NULLS LAST
