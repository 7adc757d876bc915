-- Share of each weekly signup cohort that logs in during every following week.
WITH members AS (
    SELECT user_id, CAST(date_trunc('week', min("timestamp")) AS DATE) AS signup_week
    FROM signup_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY user_id
),
cohorts AS (SELECT signup_week, count(*) AS cohort_users FROM members GROUP BY signup_week),
grid AS (
    SELECT signup_week, cohort_users,
           unnest(range(0, (SELECT CAST(date_trunc('week', max("timestamp")) AS DATE) FROM login_events) - signup_week + 1, 7)) AS days
    FROM cohorts
)
SELECT g.signup_week, CAST(g.days // 7 AS INTEGER) AS week_number, g.cohort_users,
       count(DISTINCT l.user_id) AS active_users, count(DISTINCT l.user_id) / g.cohort_users AS retention
FROM grid g
LEFT JOIN (
    SELECT m.user_id, m.signup_week, CAST(date_trunc('week', e."timestamp") AS DATE) - m.signup_week AS days
    FROM members m JOIN login_events e ON e.user_id = m.user_id
) l ON l.signup_week = g.signup_week AND l.days = g.days
GROUP BY g.signup_week, g.days, g.cohort_users
