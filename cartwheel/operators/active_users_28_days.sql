-- Distinct users with a login attempt in the 28 days up to each day.
WITH l AS (
    SELECT DISTINCT CAST("timestamp" AS DATE) AS d, user_id FROM login_events WHERE "timestamp" IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM l)
SELECT day, count(DISTINCT l.user_id) AS active_users
FROM days LEFT JOIN l ON l.d BETWEEN day - 27 AND day
GROUP BY day
