-- Status events per status, largest first.
SELECT status, count(*) AS event_count
FROM order_status_events
GROUP BY status
ORDER BY event_count DESC, status ASC NULLS LAST
