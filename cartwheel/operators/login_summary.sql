-- Whole-table login summary.
SELECT count(*) AS total_events,
       count(DISTINCT user_id) AS unique_users,
       min(CAST("timestamp" AS DATE)) AS first_date,
       max(CAST("timestamp" AS DATE)) AS last_date
FROM login_events
