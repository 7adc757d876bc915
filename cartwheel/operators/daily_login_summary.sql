-- Login attempts and distinct users on 2025-11-30.
SELECT DATE '2025-11-30' AS day,
       count(*) AS daily_events,
       count(DISTINCT user_id) AS daily_unique_users
FROM login_events
WHERE CAST("timestamp" AS DATE) = DATE '2025-11-30'
