-- Signups inferred for users with logins but no signup, 30 minutes before the first login.
SELECT l.user_id, min(l."timestamp") - INTERVAL 30 MINUTE AS signup_timestamp
FROM login_events l
WHERE NOT EXISTS (SELECT 1 FROM signup_events s WHERE s.user_id = l.user_id)
GROUP BY l.user_id
