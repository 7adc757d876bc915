-- Successful logins of 2025-11-30 (the clickstream is already loaded).
SELECT session_id, user_id, "timestamp",
       CASE WHEN (SELECT count(*) FROM session_events) = 0 THEN 'initial' ELSE 'incremental' END AS load_mode
FROM login_events
WHERE status = 'success'
  AND ((SELECT count(*) FROM session_events) = 0 OR CAST("timestamp" AS DATE) = DATE '2025-11-30')
