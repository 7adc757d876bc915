-- Per-user login dates, attempts with a time and distinct login days.
SELECT user_id,
       min(CAST("timestamp" AS DATE)) AS first_login_date,
       max(CAST("timestamp" AS DATE)) AS last_login_date,
       count("timestamp") AS total_logins,
       count(DISTINCT CAST("timestamp" AS DATE)) AS login_days
FROM login_events
GROUP BY user_id
