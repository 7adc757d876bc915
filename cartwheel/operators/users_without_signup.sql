-- Users with logins but no signup, with their first login time.
SELECT l.user_id, min(l."timestamp") AS first_login
FROM login_events l
WHERE NOT EXISTS (SELECT 1 FROM signup_events s WHERE s.user_id = l.user_id)
GROUP BY l.user_id
